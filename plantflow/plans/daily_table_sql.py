"""Reference SQL (DuckDB dialect) for the analysis table and its direct queries.

Each constant is a complete query over views named like the input tables.  The
tests run them in DuckDB and compare with the Spark jobs; they restate the
rules independently of the DataFrame code.
"""

from __future__ import annotations

from plantflow import defaults

AS_OF = defaults.AS_OF.isoformat()

# Sheet layouts and the sheet each mapping section reads.
LAYOUT_CTES = """
layout(sheet, header_row, units_row, first_data, lead_cols) AS (
    VALUES ('ops', 3, 2, 6, 0), ('instruments', 4, 6, 7, 2), ('lab', 4, 3, 7, 0)),
sections(section, map_sheet) AS (
    VALUES ('influent', 'ops'), ('bioreactor', 'ops'), ('sludge', 'ops'), ('kiln', 'ops'),
           ('effluent', 'ops'), ('power', 'ops'), ('instruments', 'instruments'), ('lab', 'lab')),
pc AS (
    SELECT c.*, c.col_ord - l.lead_cols AS position, l.header_row, l.units_row, l.first_data, l.lead_cols
    FROM sheet_cells c JOIN layout l USING (sheet)),
hdr AS (
    SELECT file_id, sheet, position, max(value) AS raw
    FROM pc WHERE row_ord = header_row AND position >= 0 GROUP BY ALL),
ext AS (
    SELECT file_id, plant_id, sheet, any_value(lead_cols) AS lead_cols,
           unnest(generate_series(0, max(position))) AS position
    FROM pc WHERE position >= 0 GROUP BY file_id, plant_id, sheet),
cols AS (
    SELECT e.file_id, e.plant_id, e.sheet, e.position, e.lead_cols,
           CASE WHEN regexp_replace(h.raw, '^\\s+|\\s+$', '', 'g') = '' THEN NULL ELSE h.raw END AS raw
    FROM ext e LEFT JOIN hdr h USING (file_id, sheet, position)),
catalog AS (
    SELECT file_id, plant_id, sheet, position,
           CASE WHEN raw IS NULL THEN 'Unnamed: ' || CAST(position + lead_cols AS VARCHAR)
                WHEN occ = 0 THEN raw
                ELSE raw || '.' || CAST(occ AS VARCHAR) END AS name
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sheet, raw ORDER BY position) - 1 AS occ
          FROM cols)),
drows AS (
    SELECT file_id, sheet, row_ord, any_value(plant_id) AS plant_id,
           any_value(uploaded_at) AS uploaded_at,
           max(CASE WHEN position = 0 THEN value END) AS date_text
    FROM pc WHERE row_ord >= first_data AND position >= 0 GROUP BY ALL),
prows AS (
    SELECT *,
      CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE)
           WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE) END AS day
    FROM (SELECT *, regexp_replace(date_text, '^\\s+|\\s+$', '', 'g') AS t FROM drows)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, sheet, day
                                 ORDER BY uploaded_at DESC, file_id DESC, row_ord) AS rn,
              count(*) OVER (PARTITION BY plant_id, sheet, day) AS n_candidates
    FROM prows WHERE day IS NOT NULL),
chosen AS (SELECT plant_id, sheet, day, file_id, row_ord, n_candidates FROM ranked WHERE rn = 1),
aligned AS (
    SELECT o.plant_id, o.day,
           o.file_id AS ops_file_id, o.row_ord AS ops_row_ord,
           i.file_id AS instruments_file_id, i.row_ord AS instruments_row_ord,
           l.file_id AS lab_file_id, l.row_ord AS lab_row_ord
    FROM chosen o
    JOIN chosen i ON i.plant_id = o.plant_id AND i.day = o.day AND i.sheet = 'instruments'
    JOIN chosen l ON l.plant_id = o.plant_id AND l.day = o.day AND l.sheet = 'lab'
    WHERE o.sheet = 'ops'),
mapping AS (
    SELECT m.section, m.ord, m.source, m.target, s.map_sheet
    FROM column_map m JOIN sections s USING (section) WHERE m.target <> 'day'),
vals AS (
    SELECT ch.plant_id, ch.day, mp.target,
           CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(v AS DOUBLE) END AS num
    FROM chosen ch
    JOIN (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM pc) p
      ON p.file_id = ch.file_id AND p.sheet = ch.sheet AND p.row_ord = ch.row_ord AND p.position >= 1
    JOIN catalog ct ON ct.file_id = p.file_id AND ct.sheet = p.sheet AND ct.position = p.position
    JOIN mapping mp ON mp.map_sheet = p.sheet AND mp.source = ct.name)
"""

WEATHER_CTES = f"""
arch AS (
    SELECT *, CASE WHEN yr IS NOT NULL AND mon BETWEEN 1 AND 12 AND dy >= 1
                    AND dy <= day(last_day(make_date(yr, mon, 1)))
               THEN make_date(yr, mon, dy) END AS day
    FROM weather_archive),
feedday AS (
    SELECT station_id, day,
           count(*) FILTER (WHERE feed = 'P24') AS n_p, count(*) FILTER (WHERE feed = 'TMED') AS n_t,
           count(*) FILTER (WHERE feed = 'PRES') AS n_r,
           max(p24) FILTER (WHERE feed = 'P24') AS precip_mm,
           max(tmed) FILTER (WHERE feed = 'TMED') AS temp_tenths,
           max(pres00) FILTER (WHERE feed = 'PRES') AS pres00,
           max(pres07) FILTER (WHERE feed = 'PRES') AS pres07,
           max(pres13) FILTER (WHERE feed = 'PRES') AS pres13,
           max(pres18) FILTER (WHERE feed = 'PRES') AS pres18
    FROM arch WHERE day IS NOT NULL GROUP BY ALL),
history AS (
    SELECT station_id, day, precip_mm, temp_tenths, pres00, pres07, pres13, pres18
    FROM feedday WHERE n_p = 1 AND n_t = 1 AND n_r = 1),
live_conv AS (
    SELECT station_id, observed_at, CAST(observed_at AS DATE) AS day,
           CAST(trunc(rain_cm * 10.0) AS INTEGER) AS precip_mm,
           CAST(trunc(temp_c * 10.0) AS INTEGER) AS temp_tenths,
           CAST(trunc(pres00_kpa * 100.0) AS INTEGER) AS pres00,
           CAST(trunc(pres07_kpa * 100.0) AS INTEGER) AS pres07,
           CAST(trunc(pres13_kpa * 100.0) AS INTEGER) AS pres13,
           CAST(trunc(pres18_kpa * 100.0) AS INTEGER) AS pres18,
           received_at
    FROM weather_live),
marks AS (SELECT station_id, max(day) AS last_day FROM history GROUP BY ALL),
appended AS (
    SELECT station_id, day, precip_mm, temp_tenths, pres00, pres07, pres13, pres18 FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.station_id, c.day
            ORDER BY received_at, observed_at, precip_mm, temp_tenths, pres00, pres07, pres13, pres18) AS rn
        FROM live_conv c LEFT JOIN marks m USING (station_id)
        WHERE precip_mm IS NOT NULL AND temp_tenths IS NOT NULL AND pres00 IS NOT NULL
          AND pres07 IS NOT NULL AND pres13 IS NOT NULL AND pres18 IS NOT NULL
          AND (m.last_day IS NULL OR c.day > m.last_day) AND c.day < DATE '{AS_OF}')
    WHERE rn = 1),
weather AS (
    SELECT *, 'archive' AS source FROM history
    UNION ALL
    SELECT station_id, day, CAST(precip_mm AS DOUBLE), CAST(temp_tenths AS DOUBLE),
           CAST(pres00 AS DOUBLE), CAST(pres07 AS DOUBLE), CAST(pres13 AS DOUBLE),
           CAST(pres18 AS DOUBLE), 'live' FROM appended)
"""


def plant_days_sql(targets: list[str]) -> str:
    """``WITH`` clause ending in ``d0``: the analysis table (before periods)
    with the given mapped targets, the derived columns and the weather."""
    pivots = ",\n           ".join(
        f"max(num) FILTER (WHERE target = '{t}') AS {t}" for t in targets)
    return f"""WITH {LAYOUT_CTES}, {WEATHER_CTES},
wide AS (
    SELECT a.plant_id, a.day,
           {pivots}
    FROM aligned a LEFT JOIN vals v USING (plant_id, day) GROUP BY a.plant_id, a.day),
d0 AS (
    SELECT w.*,
           w.inf_so4_conc * w.inf_flow / 1000.0 AS inf_so4,
           w.inf_po4p_conc * w.inf_flow / 1000.0 AS inf_po4p,
           CASE WHEN w.inf_cod_conc <> 0 THEN w.inf_bod5_conc / w.inf_cod_conc END AS inf_ratio_bod5_cod,
           CASE WHEN w.bio_in_cod_conc <> 0 THEN w.bio_in_bod5_conc / w.bio_in_cod_conc END
               AS bio_in_ratio_bod5_cod,
           (w.bio_ctl_do_r1_z1 + w.bio_ctl_do_r2_z1 + w.bio_ctl_do_r3_z1) / 3.0 AS bio_ctl_do_mean_z1,
           (w.bio_ctl_do_r1_z2 + w.bio_ctl_do_r2_z2 + w.bio_ctl_do_r3_z2) / 3.0 AS bio_ctl_do_mean_z2,
           p.station_id, we.precip_mm, we.temp_tenths, we.pres00, we.pres07, we.pres13, we.pres18
    FROM wide w
    LEFT JOIN plants p USING (plant_id)
    LEFT JOIN weather we ON we.station_id = p.station_id AND we.day = w.day),
bounds AS (
    SELECT period, start_excl, coalesce(end_incl, DATE '{AS_OF}' - INTERVAL 1 DAY) AS end_day
    FROM period_defs),
daily AS (
    SELECT b.period, d0.* FROM d0 JOIN bounds b ON d0.day > b.start_excl AND d0.day <= b.end_day)
"""


# Mapped columns the derived measures read, plus those the queries show.
BASE_TARGETS = [
    "inf_flow", "inf_bod5_conc", "inf_cod_conc", "inf_so4_conc", "inf_po4p_conc",
    "bio_in_bod5_conc", "bio_in_cod_conc",
    "bio_ctl_do_r1_z1", "bio_ctl_do_r2_z1", "bio_ctl_do_r3_z1",
    "bio_ctl_do_r1_z2", "bio_ctl_do_r2_z2", "bio_ctl_do_r3_z2",
    "eff_bod5_conc", "eff_cod_conc", "eff_tss_conc", "eff_tp_conc", "eff_tkn_conc",
    "eff_bod5_removal", "eff_cod_removal", "eff_tss_removal", "eff_tp_removal",
    "eff_tkn_removal", "ins_air1", "ins_air2",
]

_D0 = plant_days_sql(BASE_TARGETS)
_PERIOD2 = (f"(SELECT * FROM d0 WHERE day > (SELECT start_excl FROM bounds WHERE period = "
            f"'{defaults.PERIOD}') AND day <= (SELECT end_day FROM bounds WHERE period = "
            f"'{defaults.PERIOD}'))")

ALIGN_SHEETS_SQL = f"WITH {LAYOUT_CTES} SELECT * FROM aligned"

DEDUP_FIRST_ROW_SQL = f"WITH {LAYOUT_CTES} SELECT * FROM chosen"

PARSE_DAY_SQL = (f"WITH {LAYOUT_CTES} SELECT file_id, sheet, row_ord, date_text, day FROM prows")

COLUMN_CATALOG_SQL = f"WITH {LAYOUT_CTES} SELECT * FROM catalog"

SHEET_UNITS_SQL = f"""WITH {LAYOUT_CTES},
u AS (SELECT file_id, sheet, position, max(value) AS u FROM pc
      WHERE row_ord = units_row AND position >= 1 GROUP BY ALL)
SELECT c.file_id, c.sheet, c.position, c.name,
       CASE WHEN regexp_replace(u.u, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
            ELSE regexp_replace(u.u, '^\\s+|\\s+$', '', 'g') END AS unit
FROM catalog c LEFT JOIN u USING (file_id, sheet, position) WHERE c.position >= 1"""

SHEET_ROWS_SQL = f"""WITH {LAYOUT_CTES}
SELECT p.file_id, p.plant_id, p.sheet, p.row_ord, p.position, p.value, d.value AS date_text
FROM pc p LEFT JOIN pc d ON d.file_id = p.file_id AND d.sheet = p.sheet AND d.row_ord = p.row_ord
     AND d.position = 0
WHERE p.row_ord >= p.first_data AND p.position >= 1"""

COERCE_NUMERIC_SQL = f"""WITH {LAYOUT_CTES}
SELECT file_id, sheet, row_ord, position, value,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(v AS DOUBLE) END AS number
FROM (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM pc)
WHERE row_ord >= first_data AND position >= 1"""

SELECT_MAPPED_SQL = f"""WITH {LAYOUT_CTES},
rws AS (SELECT DISTINCT file_id, plant_id, sheet, row_ord FROM pc
        WHERE row_ord >= first_data AND position >= 1),
mp AS (SELECT m.section, m.source, m.target, s.map_sheet
       FROM column_map m JOIN sections s USING (section) WHERE m.target <> 'day')
SELECT r.file_id, r.plant_id, mp.section, r.row_ord, mp.target, p.value
FROM rws r JOIN mp ON mp.map_sheet = r.sheet
LEFT JOIN catalog ct ON ct.file_id = r.file_id AND ct.sheet = r.sheet AND ct.name = mp.source
LEFT JOIN pc p ON p.file_id = r.file_id AND p.sheet = r.sheet AND p.row_ord = r.row_ord
     AND p.position = ct.position"""

AUDIT_DUPLICATE_KEYS_SQL = f"""WITH {LAYOUT_CTES}
SELECT plant_id, sheet, day, count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM prows WHERE day IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

FILTER_PERIOD_SQL = f"""{_D0}
SELECT plant_id, day, eff_bod5_conc, inf_flow FROM {_PERIOD2} x"""

SLICE_RANGE_SQL = f"""{_D0}
SELECT plant_id, day, eff_bod5_conc, inf_flow FROM d0
WHERE day BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'"""

TAG_PERIODS_SQL = f"""{_D0}
SELECT plant_id, day, period FROM daily"""

MASS_LOADS_SQL = f"""{_D0}
SELECT plant_id, day, inf_so4, inf_po4p FROM d0"""

BOD_COD_RATIOS_SQL = f"""{_D0}
SELECT plant_id, day, inf_ratio_bod5_cod, bio_in_ratio_bod5_cod FROM d0"""

OXYGEN_ZONE_MEANS_SQL = f"""{_D0}
SELECT plant_id, day, bio_ctl_do_mean_z1, bio_ctl_do_mean_z2 FROM d0"""

ENRICH_WEATHER_SQL = f"""{_D0}
SELECT plant_id, day, station_id, precip_mm, temp_tenths, pres00, pres07, pres13, pres18
FROM d0"""

LATEST_DAY_SQL = f"""{_D0}
SELECT p.plant_id, coalesce(max(d0.day), DATE '{AS_OF}' - INTERVAL 1 DAY) AS latest_day,
       max(d0.day) IS NOT NULL AS known
FROM plants p LEFT JOIN d0 USING (plant_id) GROUP BY p.plant_id"""

MONTH_EXTENT_SQL = f"""{_D0}
SELECT plant_id, count(DISTINCT date_trunc('month', day)) AS n_months,
       CAST(date_trunc('month', min(day)) - INTERVAL 1 MONTH AS DATE) AS start_month,
       CAST(date_trunc('month', max(day)) + INTERVAL 1 MONTH AS DATE) AS end_month
FROM d0 GROUP BY plant_id"""

ATTACH_LIMITS_SQL = f"""{_D0}
SELECT d0.plant_id, d0.day, l.variable,
       CASE l.variable WHEN 'eff_tss_conc' THEN eff_tss_conc WHEN 'eff_bod5_conc' THEN eff_bod5_conc
            WHEN 'eff_cod_conc' THEN eff_cod_conc WHEN 'eff_tp_conc' THEN eff_tp_conc
            WHEN 'eff_tkn_conc' THEN eff_tkn_conc END AS value,
       l.limit_value, l.unit
FROM d0 CROSS JOIN (SELECT * FROM discharge_limits WHERE variable_set = 'concentration') l"""

DAILY_PLANT_TABLE_SQL = f"""{_D0}
SELECT plant_id, day, period, eff_bod5_conc, inf_flow, precip_mm FROM daily"""

WEATHER_HISTORY_BUILD_SQL = f"WITH {WEATHER_CTES} SELECT * FROM history"

WEATHER_LIVE_APPEND_SQL = f"WITH {WEATHER_CTES} SELECT * FROM weather"

MERGE_WEATHER_FEEDS_SQL = f"""WITH {WEATHER_CTES}
SELECT p.station_id, p.day, p.p24 AS precip_mm, t.tmed AS temp_tenths,
       r.pres00, r.pres07, r.pres13, r.pres18
FROM (SELECT * FROM arch WHERE feed = 'P24' AND day IS NOT NULL) p
JOIN (SELECT * FROM arch WHERE feed = 'TMED' AND day IS NOT NULL) t USING (station_id, day)
JOIN (SELECT * FROM arch WHERE feed = 'PRES' AND day IS NOT NULL) r USING (station_id, day)"""

LIVE_WEATHER_UNITS_SQL = f"WITH {WEATHER_CTES} SELECT * FROM live_conv"

DAY_FROM_PARTS_SQL = f"WITH {WEATHER_CTES} SELECT station_id, feed, yr, mon, dy, day FROM arch"

PENDING_CTES = f"""{WEATHER_CTES},
st AS (SELECT DISTINCT station_id FROM plants),
fl AS (SELECT station_id, min(CAST(observed_at AS DATE)) AS first_live FROM weather_live GROUP BY ALL),
s AS (SELECT st.station_id, coalesce(m.last_day + INTERVAL 1 DAY, fl.first_live) AS start
      FROM st LEFT JOIN marks m USING (station_id) LEFT JOIN fl USING (station_id)),
pd AS (
    SELECT station_id, CAST(unnest(generate_series(start, DATE '{AS_OF}' - INTERVAL 1 DAY,
                                                   INTERVAL 1 DAY)) AS DATE) AS day
    FROM s WHERE start IS NOT NULL AND start <= DATE '{AS_OF}' - INTERVAL 1 DAY)
"""

PENDING_DAYS_SQL = f"WITH {PENDING_CTES} SELECT * FROM pd"

PENDING_LIVE_ROWS_SQL = f"""WITH {PENDING_CTES}
SELECT l.station_id, l.observed_at, CAST(l.observed_at AS DATE) AS day, l.rain_cm, l.temp_c,
       l.pres00_kpa, l.pres07_kpa, l.pres13_kpa, l.pres18_kpa, l.received_at
FROM weather_live l SEMI JOIN pd ON pd.station_id = l.station_id
     AND pd.day = CAST(l.observed_at AS DATE)"""

DROP_INCOMPLETE_SQL = """SELECT * FROM weather_live
WHERE rain_cm IS NOT NULL AND temp_c IS NOT NULL AND pres00_kpa IS NOT NULL
  AND pres07_kpa IS NOT NULL AND pres13_kpa IS NOT NULL AND pres18_kpa IS NOT NULL"""

STACK_BATCHES_SQL = f"""WITH {WEATHER_CTES}
SELECT p.station_id, p.day, p.p24 AS precip_mm, t.tmed AS temp_tenths,
       r.pres00, r.pres07, r.pres13, r.pres18, CAST(NULL AS TIMESTAMP) AS observed_at,
       CAST(NULL AS TIMESTAMP) AS received_at, 'archive' AS source
FROM (SELECT * FROM arch WHERE feed = 'P24' AND day IS NOT NULL) p
JOIN (SELECT * FROM arch WHERE feed = 'TMED' AND day IS NOT NULL) t USING (station_id, day)
JOIN (SELECT * FROM arch WHERE feed = 'PRES' AND day IS NOT NULL) r USING (station_id, day)
UNION ALL
SELECT station_id, day, precip_mm, temp_tenths, pres00, pres07, pres13, pres18, observed_at,
       received_at, 'live' FROM live_conv"""

_COERCE = ("CASE WHEN regexp_full_match(regexp_replace(p.value, '^\\s+|\\s+$', '', 'g'), "
           "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST(regexp_replace(p.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")

AUDIT_MISSING_COLUMNS_SQL = f"""WITH {LAYOUT_CTES},
files AS (SELECT DISTINCT file_id, plant_id FROM catalog),
mp AS (SELECT m.section, m.source, m.target, s.map_sheet
       FROM column_map m JOIN sections s USING (section) WHERE m.source IS NOT NULL)
SELECT f.file_id, f.plant_id, mp.section, mp.source, mp.target
FROM files f CROSS JOIN mp
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.file_id = f.file_id AND c.sheet = mp.map_sheet
                  AND c.name = mp.source)"""

AUDIT_ALL_NULL_SQL = f"""WITH {LAYOUT_CTES},
files AS (SELECT DISTINCT file_id, plant_id FROM catalog),
mp AS (SELECT m.section, m.source, m.target, s.map_sheet
       FROM column_map m JOIN sections s USING (section) WHERE m.target <> 'day'),
dated AS (
    SELECT p.file_id, p.sheet, ct.name, ({_COERCE}) IS NOT NULL AS has
    FROM pc p
    JOIN prows r ON r.file_id = p.file_id AND r.sheet = p.sheet AND r.row_ord = p.row_ord
    JOIN catalog ct ON ct.file_id = p.file_id AND ct.sheet = p.sheet AND ct.position = p.position
    WHERE r.day IS NOT NULL AND p.position >= 1),
filled AS (SELECT file_id, sheet, name, bool_or(has) AS has FROM dated GROUP BY ALL),
judged AS (
    SELECT f.file_id, f.plant_id, mp.section, mp.target,
           CASE WHEN c.name IS NULL THEN 'missing'
                WHEN coalesce(fl.has, false) = false THEN 'empty' END AS reason
    FROM files f CROSS JOIN mp
    LEFT JOIN catalog c ON c.file_id = f.file_id AND c.sheet = mp.map_sheet AND c.name = mp.source
    LEFT JOIN filled fl ON fl.file_id = f.file_id AND fl.sheet = mp.map_sheet AND fl.name = mp.source)
SELECT * FROM judged WHERE reason IS NOT NULL"""

AUDIT_MIN_SPAN_SQL = f"""{_D0},
s AS (SELECT plant_id, min(day) AS f, max(day) AS l FROM {_PERIOD2} x GROUP BY plant_id)
SELECT plant_id, f AS first_day, l AS last_day,
       CASE WHEN day(l) = day(f) OR (l = last_day(l) AND f = last_day(f))
            THEN CAST(12 * (year(l) - year(f)) + month(l) - month(f) AS DOUBLE)
            ELSE 12 * (year(l) - year(f)) + month(l) - month(f) + (day(l) - day(f)) / 31.0 END AS months,
       CASE WHEN day(l) = day(f) OR (l = last_day(l) AND f = last_day(f))
            THEN CAST(12 * (year(l) - year(f)) + month(l) - month(f) AS DOUBLE)
            ELSE 12 * (year(l) - year(f)) + month(l) - month(f) + (day(l) - day(f)) / 31.0 END >= 8.5 AS enough
FROM s"""

REPORT_DATES_SQL = f"""{_D0},
days AS (SELECT DISTINCT day FROM d0),
t AS (SELECT day, CAST(month(day) AS VARCHAR) || '/' || CAST(day(day) AS VARCHAR) || '/' || strftime(day, '%y') AS s
      FROM days)
SELECT s AS text, day, strftime(day, '%d/%m/%Y') AS day_text, epoch_ms(CAST(day AS TIMESTAMP)) AS epoch_ms FROM t
UNION ALL
SELECT s || ' 12:00 AM', day, strftime(day, '%d/%m/%Y'), epoch_ms(CAST(day AS TIMESTAMP)) FROM t"""

WEATHER_LIVE_STREAM_SQL = f"""WITH {WEATHER_CTES},
v AS (
    SELECT c.*, m.last_day,
           (precip_mm IS NOT NULL AND temp_tenths IS NOT NULL AND pres00 IS NOT NULL
            AND pres07 IS NOT NULL AND pres13 IS NOT NULL AND pres18 IS NOT NULL
            AND c.day < DATE '{AS_OF}') AS valid
    FROM live_conv c LEFT JOIN marks m USING (station_id)),
w AS (
    SELECT *, max(CASE WHEN valid THEN day END) OVER (
               PARTITION BY station_id ORDER BY received_at, observed_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM v)
SELECT station_id, day, precip_mm, temp_tenths, pres00, pres07, pres13, pres18, 'archive' AS source
FROM history
UNION ALL
SELECT station_id, day, CAST(precip_mm AS DOUBLE), CAST(temp_tenths AS DOUBLE), CAST(pres00 AS DOUBLE),
       CAST(pres07 AS DOUBLE), CAST(pres13 AS DOUBLE), CAST(pres18 AS DOUBLE), 'live'
FROM w WHERE valid AND (greatest(last_day, seen) IS NULL OR day > greatest(last_day, seen))"""
