"""Refresh over moving run dates, and the compliance, basin and silence jobs on small rows."""

import datetime

from plantflow.plans import daily_jobs, performance_jobs, refresh_jobs

T = datetime.datetime


def test_refresh_follows_the_run_date(spark, root_small, tmp_path):
    store = str(tmp_path / "table")
    since = T(2030, 1, 1)  # no newer upload
    for as_of in (datetime.date(2018, 6, 15), datetime.date(2018, 6, 20), datetime.date(2018, 6, 20)):
        got = refresh_jobs.refresh(spark, root_small, store, since, as_of).drop("month")
        full = daily_jobs.daily_plant_table(spark, root_small, as_of).select(*got.columns)
        assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()
        audits = spark.read.parquet(f"{store}_audits")
        assert audits.count() == audits.distinct().count() > 0


def test_stored_months_hold_all_plants(spark, tmp_path):
    store, day = tmp_path / "table", datetime.date(2024, 2, 1)
    schema = "plant_id bigint, day date, month string, flow double"
    rows = [(plant, d, d.isoformat()[:7], 1.0) for plant in range(60) for d in (day, day.replace(month=3))]
    refresh_jobs._write(spark.createDataFrame(rows, schema), str(store), whole=True)
    assert len(list(store.rglob("part-*.parquet"))) < 10
    fresh = spark.createDataFrame([(7, day.replace(day=2), "2024-02", 2.0)], schema)
    for _ in range(2):
        refresh_jobs._replace(fresh, str(store), fresh.select("plant_id", "month"))
        got = {(r.plant_id, r.day): r.flow for r in spark.read.parquet(str(store)).collect()}
        want = {(plant, d): flow for plant, d, _, flow in rows if (plant, d) != (7, day)}
        assert got == want | {(7, day.replace(day=2)): 2.0}


def test_compliance_counts_breaches_on_the_right_side(spark):
    limits = spark.createDataFrame(
        [("efficiency", "removal", 0.8), ("concentration", "cod", 100.0)],
        "variable_set string, variable string, limit_value double")
    day = datetime.date(2024, 2, 1)
    days = spark.createDataFrame(
        [(1, day, 0.8, 100.0), (1, day.replace(day=2), 0.7, 101.0), (1, day.replace(day=3), None, None),
         (2, day, None, 5.0)], "plant_id bigint, day date, removal double, cod double")
    got = {(r.plant_id, r.variable): (r.n_values, r.n_breaches, r.worst_value)
           for r in performance_jobs.compliance(days, limits).collect()}
    assert got == {(1, "removal"): (2, 1, 0.7), (1, "cod"): (2, 1, 101.0),
                   (2, "removal"): (0, 0, None), (2, "cod"): (1, 0, 5.0)}


def test_basins_ignore_case_and_share_the_null_row(spark):
    day = datetime.date(2024, 2, 1)
    days = spark.createDataFrame(
        [(p, day, 1000.0, 500.0, 100.0, 200.0) for p in (1, 2, 3, 4)] + [(1, day, None, 1.0, 1.0, 1.0)],
        "plant_id bigint, day date, inf_flow double, inf_cod_conc double, eff_cod_conc double, power_kwh double")
    plants = spark.createDataFrame([(1, " Ebro\t"), (2, "ebro"), (3, " ")], "plant_id bigint, basin string")
    got = {r.basin: (r.n_plants, r.n_plant_days, r.cod_removed_kg, r.kwh_per_m3)
           for r in performance_jobs.basin_months(days, plants).collect()}
    assert got == {"ebro": (2, 2, 800.0, 0.2), None: (2, 2, 800.0, 0.2)}


def test_silences_of_more_than_a_week(spark):
    times = [T(2024, 1, 1), T(2024, 1, 8), T(2024, 1, 8, 12), T(2024, 1, 15, 12, 30), T(2024, 3, 1)]
    clean = spark.createDataFrame([(1, "a", t.date(), t) for t in times],
                                  "plant_id bigint, tag string, day date, read_at timestamp_ntz")
    got = sorted(tuple(r) for r in performance_jobs.silences(clean, T(2024, 2, 1)).collect())
    assert got == [(1, "a", times[2], times[3], 168.5), (1, "a", times[3], None, 395.5)]


def test_limits_files_keep_odd_names(spark, tmp_path):
    rows = [("x", 'a;b "c" ', 1.5), ("x", " d", 2.0), ("y", "e", 3.0)]
    limits = spark.createDataFrame(rows, "variable_set string, variable string, limit_value double")
    for _ in range(2):
        performance_jobs.write_limits(limits, str(tmp_path / "limits"))
    got = performance_jobs.read_limits(spark, str(tmp_path / "limits")).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_only_missing_models_are_trained(spark, root_small, tmp_path):
    from plantflow.plans import report_jobs as R

    store, targets = str(tmp_path / "store"), ["power_kwh", "eff_bod5_conc"]

    def runs():
        return {(r.plant_id, r.target): r.run for r in R.stored_models(spark, store).collect()}

    R.train_targets(spark, root_small, store=store, targets=targets)
    before = runs()
    assert R.drop_models(spark, store, ["power_kwh", "none"]) == ["none"]
    assert {t for _, t in runs()} == {"eff_bod5_conc"}
    assert R.stored_models(spark, store, "rules").filter("target = 'power_kwh'").isEmpty()
    R.train_targets(spark, root_small, store=store, targets=targets)
    after = runs()
    assert after.keys() == before.keys()
    assert all((after[k] == before[k]) == (k[1] == "eff_bod5_conc") for k in before)
