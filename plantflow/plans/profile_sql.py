"""Reference SQL (DuckDB dialect) for the profile jobs, on the default period
(``period2``) and variable set (``concentration``)."""

from __future__ import annotations

from plantflow import defaults
from plantflow.plans.daily_table_sql import BASE_TARGETS, plant_days_sql
from plantflow.plans.profile_jobs import BIN_VARIABLES

CONC = ("eff_bod5_conc", "eff_cod_conc", "eff_tkn_conc", "eff_tp_conc", "eff_tss_conc")

_BASE = plant_days_sql(BASE_TARGETS) + f""",
p2 AS (SELECT * FROM d0 WHERE day > (SELECT start_excl FROM bounds WHERE period = '{defaults.PERIOD}')
                          AND day <= (SELECT end_day FROM bounds WHERE period = '{defaults.PERIOD}')),
lab AS (
    SELECT *, CASE WHEN eff_cod_conc < 45 THEN 'cluster_0' WHEN eff_cod_conc < 55 THEN 'cluster_1'
                   WHEN eff_cod_conc < 65 THEN 'cluster_2' ELSE 'cluster_3' END AS cluster
    FROM p2 WHERE eff_cod_conc IS NOT NULL),
lim AS (SELECT variable, limit_value, unit FROM discharge_limits WHERE variable_set = 'concentration')"""


def _long(source: str, cols, extra: str = "") -> str:
    parts = [f"SELECT plant_id, day{extra}, '{c}' AS variable, CAST({c} AS DOUBLE) AS value FROM {source}"
             for c in cols]
    return "\nUNION ALL\n".join(parts)


_CONC_LONG = f"conc_long AS ({_long('lab', CONC, ', cluster')})"

_BINS = f"""bin_long AS ({_long('p2', BIN_VARIABLES)}),
edges AS (SELECT plant_id, variable, min(value) AS lo, max(value) AS hi,
                 (max(value) - min(value)) / 5.0 AS w
          FROM bin_long GROUP BY ALL HAVING min(value) IS NOT NULL),
binned AS (
    SELECT b.*, CASE WHEN b.value IS NULL THEN NULL WHEN e.w = 0 THEN 1
                     ELSE least(greatest(CAST(floor((b.value - e.lo) / e.w) AS INTEGER) + 1, 1), 5) END AS bin,
           e.lo, e.w
    FROM bin_long b LEFT JOIN edges e USING (plant_id, variable)),
labelled_bins AS (
    SELECT *, CASE WHEN bin IS NOT NULL THEN printf('range%d [%.2f - %.2f]', bin, lo + (bin - 1) * w, lo + bin * w) END AS label
    FROM binned)"""

NORMALIZE_INDICATORS_SQL = f"""{_BASE}, all_long AS ({_long('p2', CONC)})
SELECT a.plant_id, a.day, a.variable, a.value, a.value / l.limit_value AS normalized
FROM all_long a JOIN lim l USING (variable)"""

CLUSTER_PROFILE_SQL = f"""{_BASE}, {_CONC_LONG}
SELECT plant_id, cluster, c.variable AS indicator, avg(value / l.limit_value) AS value, avg(value) AS raw
FROM conc_long c JOIN lim l USING (variable) GROUP BY plant_id, cluster, c.variable"""

INDICATOR_WEIGHTS_SQL = f"""{_BASE}, {_CONC_LONG},
m AS (SELECT plant_id, variable, avg(value) AS mu FROM conc_long GROUP BY ALL),
cm AS (SELECT plant_id, variable, cluster, count(value) AS n, avg(value) AS mc FROM conc_long GROUP BY ALL),
tot AS (SELECT c.plant_id, c.variable, sum((c.value - m.mu) ^ 2) AS ss
        FROM conc_long c JOIN m USING (plant_id, variable) WHERE c.value IS NOT NULL GROUP BY ALL),
btw AS (SELECT cm.plant_id, cm.variable, sum(cm.n * (cm.mc - m.mu) ^ 2) AS bs
        FROM cm JOIN m USING (plant_id, variable) GROUP BY ALL)
SELECT m.plant_id, m.variable AS indicator, CASE WHEN tot.ss > 0 THEN btw.bs / tot.ss END AS weight
FROM m LEFT JOIN tot USING (plant_id, variable) LEFT JOIN btw USING (plant_id, variable)"""

_MONTHLY = """monthly AS (
    SELECT g.plant_id, g.month, c.cluster, coalesce(n.n_days, 0) AS n_days
    FROM (SELECT plant_id, CAST(unnest(generate_series(min(date_trunc('month', day)),
                 max(date_trunc('month', day)), INTERVAL 1 MONTH)) AS DATE) AS month
          FROM lab GROUP BY plant_id) g
    CROSS JOIN (VALUES ('cluster_0'), ('cluster_1'), ('cluster_2'), ('cluster_3')) c(cluster)
    LEFT JOIN (SELECT plant_id, CAST(date_trunc('month', day) AS DATE) AS month, cluster,
                      count(*) AS n_days FROM lab GROUP BY ALL) n
      ON n.plant_id = g.plant_id AND n.month = g.month AND n.cluster = c.cluster)"""

MONTHLY_CLUSTER_DAYS_SQL = f"""{_BASE}, {_MONTHLY}
SELECT * FROM monthly"""

FORECAST_CLUSTERS_SQL = f"""{_BASE}, {_MONTHLY},
f AS (SELECT plant_id, min(month) AS first_month, max(month) AS last_month FROM monthly GROUP BY ALL),
t AS (SELECT m.*, f.first_month, f.last_month,
             CAST(datediff('month', f.first_month, m.month) AS DOUBLE) AS t FROM monthly m JOIN f USING (plant_id)),
fit AS (SELECT plant_id, cluster, any_value(first_month) AS first_month, any_value(last_month) AS last_month,
               CASE WHEN count(DISTINCT t) < 2 THEN 0 ELSE regr_slope(n_days, t) END AS b,
               CASE WHEN count(DISTINCT t) < 2 THEN avg(n_days) ELSE regr_intercept(n_days, t) END AS a
        FROM t GROUP BY plant_id, cluster),
ahead AS (SELECT plant_id, cluster, first_month, a, b,
                 unnest(generate_series(datediff('month', first_month, last_month) + 1,
                                        datediff('month', first_month, last_month) + {defaults.HORIZON})) AS t
          FROM fit)
SELECT plant_id, cluster, CAST(first_month + to_months(CAST(t AS INTEGER)) AS DATE) AS month,
       least(greatest(a + b * t, 0.0),
             CAST(day(last_day(first_month + to_months(CAST(t AS INTEGER)))) AS DOUBLE)) AS predicted
FROM ahead"""

OUTLIER_SCORES_SQL = f"""{_BASE},
v AS (SELECT plant_id, day, cluster,
             eff_bod5_conc / 25.0 AS x1, eff_cod_conc / 125.0 AS x2, eff_tkn_conc / 10.0 AS x3,
             eff_tp_conc / 1.0 AS x4, eff_tss_conc / 35.0 AS x5
      FROM lab WHERE eff_bod5_conc IS NOT NULL AND eff_tkn_conc IS NOT NULL
                 AND eff_tp_conc IS NOT NULL AND eff_tss_conc IS NOT NULL),
mu AS (SELECT plant_id, cluster, avg(x1) m1, avg(x2) m2, avg(x3) m3, avg(x4) m4, avg(x5) m5
       FROM v GROUP BY ALL),
d AS (SELECT v.plant_id, v.day, v.cluster,
             sqrt((x1 - m1) ^ 2 + (x2 - m2) ^ 2 + (x3 - m3) ^ 2 + (x4 - m4) ^ 2 + (x5 - m5) ^ 2) AS distance
      FROM v JOIN mu USING (plant_id, cluster))
SELECT plant_id, day, cluster, distance,
       CASE WHEN max(distance) OVER (PARTITION BY plant_id, cluster) > 0
            THEN distance / max(distance) OVER (PARTITION BY plant_id, cluster) ELSE 0 END AS score
FROM d"""

MODE_ANOMALIES_SQL = f"""{_BASE}, {_CONC_LONG},
e AS (SELECT plant_id, variable, min(value) AS lo, (max(value) - min(value)) / 5.0 AS w
      FROM conc_long GROUP BY ALL),
b AS (SELECT c.*, CASE WHEN c.value IS NULL THEN NULL WHEN e.w = 0 THEN 1
                       ELSE least(greatest(CAST(floor((c.value - e.lo) / e.w) AS INTEGER) + 1, 1), 5) END AS bin
      FROM conc_long c LEFT JOIN e USING (plant_id, variable)),
cnt AS (SELECT plant_id, cluster, variable, bin, count(*) AS n FROM b WHERE bin IS NOT NULL GROUP BY ALL),
mode AS (SELECT plant_id, cluster, variable, bin AS mode_bin FROM (
            SELECT *, row_number() OVER (PARTITION BY plant_id, cluster, variable ORDER BY n DESC, bin) AS r
            FROM cnt) WHERE r = 1)
SELECT b.plant_id, b.day, b.variable AS indicator, b.cluster, b.value, b.bin, m.mode_bin,
       CASE WHEN b.bin IS NOT NULL THEN b.bin <> m.mode_bin END AS anomaly
FROM b LEFT JOIN mode m USING (plant_id, cluster, variable)"""

DISCRETIZE_SQL = f"""{_BASE}, {_BINS}
SELECT plant_id, day, variable, value, bin, label FROM labelled_bins"""

RANGE_TABLE_SQL = f"""{_BASE}, {_BINS}
SELECT plant_id, variable,
       array_to_string([printf('range%d [%.2f - %.2f]', k, lo + (k - 1) * w, lo + k * w)
                        FOR k IN range(1, 6)], ', ') AS values
FROM edges"""

EXPLODE_RANGES_SQL = f"""{_BASE}, {_BINS}
SELECT plant_id, variable, k AS bin_ord, printf('range%d [%.2f - %.2f]', k, lo + (k - 1) * w, lo + k * w) AS bin
FROM edges CROSS JOIN range(1, 6) r(k)"""

_PROFILE = f"""{_CONC_LONG},
profile AS (
    SELECT plant_id, cluster, c.variable AS indicator, avg(value / l.limit_value) AS value, avg(value) AS raw
    FROM conc_long c JOIN lim l USING (variable) GROUP BY plant_id, cluster, c.variable)"""

INDICATOR_SHARES_SQL = f"""{_BASE}, {_PROFILE},
tot AS (SELECT plant_id, indicator, sum(value) AS total FROM profile GROUP BY ALL HAVING sum(value) > 0),
ind AS (SELECT plant_id, indicator, total / sum(total) OVER (PARTITION BY plant_id) AS indicator_share,
               row_number() OVER (PARTITION BY plant_id ORDER BY total DESC, indicator) AS indicator_rank
        FROM tot),
cl AS (SELECT plant_id, indicator, cluster,
              value / sum(value) OVER (PARTITION BY plant_id, indicator) AS cluster_share,
              row_number() OVER (PARTITION BY plant_id, indicator ORDER BY value DESC, cluster) AS cluster_rank
       FROM profile WHERE value > 0)
SELECT ind.plant_id, ind.indicator, cl.cluster, indicator_share, indicator_rank, cluster_share, cluster_rank
FROM ind JOIN cl USING (plant_id, indicator)"""

FORMAT_PROFILE_SQL = f"""{_BASE}, {_PROFILE}
SELECT p.plant_id, p.cluster, p.indicator, round_even(CAST(CAST(p.raw AS DECIMAL(38, 10)) AS DOUBLE), 4) AS display, l.unit
FROM profile p LEFT JOIN lim l ON l.variable = p.indicator"""

RESCALE_PROFILE_SQL = f"""{_BASE}, {_PROFILE}
SELECT plant_id, cluster, indicator, value, (value - 0.0) / (1.0 - 0.0) AS scaled FROM profile"""

CLEAN_LABELS_SQL = f"""{_BASE}, {_BINS},
l AS (SELECT DISTINCT 'average(' || variable || ')' AS label FROM discharge_limits
      UNION SELECT DISTINCT 'count_' || label FROM labelled_bins WHERE label IS NOT NULL)
SELECT label,
       regexp_replace(regexp_replace(
           CASE WHEN regexp_full_match(label, 'average\\((.*)\\)')
                THEN regexp_extract(label, '^average\\((.*)\\)$', 1) ELSE label END,
           '^count_', ''), ' \\[[^\\]]*\\]$', '') AS clean
FROM l"""

LABEL_ORDINAL_SQL = f"""{_BASE}, {_BINS},
l AS (SELECT DISTINCT label FROM labelled_bins UNION SELECT DISTINCT cluster FROM lab)
SELECT label,
       CASE WHEN regexp_full_match(label, 'cluster_[0-9]+') THEN TRY_CAST(regexp_extract(label, '^cluster_([0-9]+)$', 1) AS INTEGER)
            WHEN regexp_matches(label, '^range[0-9]+') THEN TRY_CAST(regexp_extract(label, '^range([0-9]+)', 1) AS INTEGER)
       END AS ordinal
FROM l"""
