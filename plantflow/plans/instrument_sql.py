"""Reference SQL (DuckDB dialect) for the instrument jobs."""

from __future__ import annotations

from plantflow.plans.daily_table_sql import BASE_TARGETS, plant_days_sql

_ONCE = """once AS (
    SELECT reading_id, count(*) AS copies, any_value(plant_id) AS plant_id, any_value(tag) AS tag,
           any_value(read_at) AS read_at, any_value(value) AS value, any_value(unit) AS unit,
           any_value(quality) AS quality, any_value(received_at) AS received_at
    FROM instrument_readings GROUP BY reading_id),
judged AS (
    SELECT o.*, CASE WHEN p.plant_id IS NULL THEN 'unknown_plant' WHEN o.value IS NULL THEN 'null_value'
                     WHEN o.value = -9999 THEN 'sentinel' WHEN o.quality = 'bad' THEN 'bad_quality' END AS reason
    FROM once o LEFT JOIN (SELECT DISTINCT plant_id FROM plants) p USING (plant_id)),
clean AS (
    SELECT reading_id, plant_id, lower(trim(tag)) AS tag, CAST(read_at AS DATE) AS day, read_at, value,
           unit, quality, received_at
    FROM judged WHERE reason IS NULL)"""

INSTRUMENT_INGEST_SQL = f"WITH {_ONCE} SELECT * FROM clean"

INSTRUMENT_QUARANTINE_SQL = f"""WITH {_ONCE},
r AS (SELECT plant_id, lower(trim(tag)) AS tag, 'duplicate' AS reason, copies - 1 AS k FROM judged WHERE copies > 1
      UNION ALL
      SELECT plant_id, lower(trim(tag)), reason, 1 FROM judged WHERE reason IS NOT NULL)
SELECT plant_id, tag, reason, sum(k) AS n FROM r GROUP BY ALL"""

_DAILY = """tag_days AS (
    SELECT plant_id, day, tag, count(value) AS n, avg(value) AS mean_value, min(value) AS min_value,
           max(value) AS max_value, arg_min(value, (read_at, reading_id)) AS first_value,
           arg_max(value, (read_at, reading_id)) AS last_value
    FROM clean GROUP BY ALL)"""

INSTRUMENT_DAILY_VALUES_SQL = f"WITH {_ONCE}, {_DAILY} SELECT * FROM tag_days"

FIRST_NON_NULL_DAILY_SQL = """
SELECT plant_id, CAST(read_at AS DATE) AS day, lower(trim(tag)) AS tag,
       arg_min(value, (read_at, reading_id)) FILTER (WHERE value IS NOT NULL) AS first_value
FROM instrument_readings GROUP BY ALL"""

LABEL_DOMAIN_SQL = """
SELECT plant_id, list_sort(list(DISTINCT lower(trim(tag)))) AS tags,
       CAST(count(DISTINCT lower(trim(tag))) AS INTEGER) AS n_tags
FROM instrument_readings GROUP BY plant_id"""

FILTER_MEMBERS_SQL = """
SELECT * FROM instrument_readings WHERE lower(trim(tag)) IN ('inf_flow', 'r1_do_z1')"""

EQUAL_FREQUENCY_BINS_SQL = f"""WITH {_ONCE},
r AS (SELECT plant_id, tag, value, row_number() OVER (PARTITION BY plant_id, tag ORDER BY value) AS k,
             count(*) OVER (PARTITION BY plant_id, tag) AS n FROM clean)
SELECT plant_id, tag, any_value(n) AS n,
       [min(value) FILTER (WHERE k >= (n * 1 + 4) // 5), min(value) FILTER (WHERE k >= (n * 2 + 4) // 5),
        min(value) FILTER (WHERE k >= (n * 3 + 4) // 5), min(value) FILTER (WHERE k >= (n * 4 + 4) // 5)]
       AS edges
FROM r GROUP BY plant_id, tag"""

PLANT_DAY_INSTRUMENTS_SQL = f"""{plant_days_sql(BASE_TARGETS)}, {_ONCE}, {_DAILY}
SELECT d0.plant_id, d0.day,
       (SELECT mean_value FROM tag_days x WHERE x.plant_id = d0.plant_id AND x.day = d0.day AND x.tag = 'inf_flow') AS inf_flow_mean,
       (SELECT mean_value FROM tag_days x WHERE x.plant_id = d0.plant_id AND x.day = d0.day AND x.tag = 'r1_do_z1') AS r1_do_z1_mean,
       (SELECT mean_value FROM tag_days x WHERE x.plant_id = d0.plant_id AND x.day = d0.day AND x.tag = 'blower1_air') AS blower1_air_mean
FROM d0"""

INSTRUMENT_DAILY_STREAM_SQL = f"""WITH {_ONCE}
SELECT plant_id, day, tag, count(value) AS n, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM clean WHERE received_at < CAST(day + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY ALL"""
