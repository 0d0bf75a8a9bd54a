"""Reference SQL (DuckDB dialect) for the model jobs whose result is exact."""

from __future__ import annotations

from plantflow.plans.profile_sql import _BASE

CANDIDATE_PREDICTORS_SQL = """
WITH rr AS (
    SELECT *, CASE role WHEN 'OUT' THEN 0 WHEN 'IN' THEN 1 WHEN 'MANIPULABLE' THEN 2 END AS r
    FROM variable_roles WHERE name IS NOT NULL),
owner AS (SELECT name AS target, arg_max(process, process_ord) AS process
          FROM rr WHERE role = 'OUT' GROUP BY name),
items AS (
    SELECT process, 0 AS g, 0 AS u, r, ord, name FROM rr WHERE role IN ('IN', 'MANIPULABLE')
    UNION ALL
    SELECT p.process, 1, p.ord, m.r, m.ord, m.name
    FROM rr p JOIN rr m ON m.process = p.name AND m.role IN ('OUT', 'IN', 'MANIPULABLE')
    WHERE p.role = 'PROCESS_IN'),
lists AS (SELECT process, list(name ORDER BY g, u, r, ord) AS predictors FROM items GROUP BY process)
SELECT o.target, o.process, coalesce(l.predictors, CAST([] AS VARCHAR[])) AS predictors
FROM owner o LEFT JOIN lists l USING (process)"""

_SCORED = """s AS (
    SELECT plant_id, cluster AS actual,
           CASE WHEN eff_bod5_conc < 10 THEN 'cluster_0' WHEN eff_bod5_conc < 14 THEN 'cluster_1'
                WHEN eff_bod5_conc < 18 THEN 'cluster_2' ELSE 'cluster_3' END AS predicted
    FROM lab WHERE eff_bod5_conc IS NOT NULL),
cm AS (
    SELECT g.plant_id, 'pred ' || c.k AS predicted,
           count(s.actual) FILTER (WHERE s.actual = 'cluster_0') AS true_cluster_0,
           count(s.actual) FILTER (WHERE s.actual = 'cluster_1') AS true_cluster_1,
           count(s.actual) FILTER (WHERE s.actual = 'cluster_2') AS true_cluster_2,
           count(s.actual) FILTER (WHERE s.actual = 'cluster_3') AS true_cluster_3
    FROM (SELECT DISTINCT plant_id FROM s) g
    CROSS JOIN (VALUES ('cluster_0'), ('cluster_1'), ('cluster_2'), ('cluster_3')) c(k)
    LEFT JOIN s ON s.plant_id = g.plant_id AND s.predicted = c.k
    GROUP BY g.plant_id, c.k)"""

CONFUSION_MATRIX_SQL = f"""{_BASE}, {_SCORED}
SELECT * FROM cm"""

CONFUSION_LONG_SQL = f"""{_BASE}, {_SCORED}
SELECT plant_id, actual, substr(predicted, 6) AS predicted, n FROM (
    SELECT plant_id, predicted, 'cluster_0' AS actual, true_cluster_0 AS n FROM cm UNION ALL
    SELECT plant_id, predicted, 'cluster_1', true_cluster_1 FROM cm UNION ALL
    SELECT plant_id, predicted, 'cluster_2', true_cluster_2 FROM cm UNION ALL
    SELECT plant_id, predicted, 'cluster_3', true_cluster_3 FROM cm)"""

PREDICTOR_BOUNDS_SQL = f"""{_BASE},
l AS (SELECT plant_id, 'bio_ctl_do_mean_z1' AS variable, bio_ctl_do_mean_z1 AS value FROM p2 UNION ALL
      SELECT plant_id, 'bio_ctl_do_mean_z2', bio_ctl_do_mean_z2 FROM p2 UNION ALL
      SELECT plant_id, 'ins_air1', ins_air1 FROM p2 UNION ALL
      SELECT plant_id, 'ins_air2', ins_air2 FROM p2),
s AS (SELECT plant_id, variable, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
      FROM l GROUP BY ALL)
SELECT *, CASE WHEN min_value IS NOT NULL THEN greatest(0.0, min_value - 0.1 * (max_value - min_value)) END AS lo,
       max_value + 0.1 * (max_value - min_value) AS hi
FROM s"""
