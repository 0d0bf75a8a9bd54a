"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from plantflow.operators import trees as TR
from plantflow.plans import daily_jobs as DJ
from plantflow.plans import daily_table_sql as Q
from plantflow.plans import instrument_jobs as IJ
from plantflow.plans import instrument_sql as IS
from plantflow.plans import model_jobs as MJ
from plantflow.plans import model_sql as MS
from plantflow.plans import profile_jobs as PJ
from plantflow.plans import profile_sql as PS
from plantflow.plans import sheet_jobs as SJ
from plantflow.plans import weather_jobs as WJ

from oracle import assert_same

CASES = [
    (SJ.align_sheets, Q.ALIGN_SHEETS_SQL), (SJ.dedup_first_row, Q.DEDUP_FIRST_ROW_SQL),
    (SJ.parse_day, Q.PARSE_DAY_SQL), (SJ.column_catalog, Q.COLUMN_CATALOG_SQL),
    (SJ.sheet_units, Q.SHEET_UNITS_SQL), (SJ.sheet_rows, Q.SHEET_ROWS_SQL),
    (SJ.coerce_numeric, Q.COERCE_NUMERIC_SQL), (SJ.select_mapped, Q.SELECT_MAPPED_SQL),
    (SJ.audit_duplicate_keys, Q.AUDIT_DUPLICATE_KEYS_SQL),
    (SJ.audit_missing_columns, Q.AUDIT_MISSING_COLUMNS_SQL),
    (SJ.audit_all_null, Q.AUDIT_ALL_NULL_SQL),
    (DJ.daily_plant_table, Q.DAILY_PLANT_TABLE_SQL),
    (DJ.filter_period, Q.FILTER_PERIOD_SQL), (DJ.slice_range, Q.SLICE_RANGE_SQL),
    (DJ.tag_periods, Q.TAG_PERIODS_SQL), (DJ.mass_loads, Q.MASS_LOADS_SQL),
    (DJ.bod_cod_ratios, Q.BOD_COD_RATIOS_SQL), (DJ.oxygen_zone_means, Q.OXYGEN_ZONE_MEANS_SQL),
    (DJ.enrich_weather, Q.ENRICH_WEATHER_SQL), (DJ.latest_day, Q.LATEST_DAY_SQL),
    (DJ.month_extent, Q.MONTH_EXTENT_SQL), (DJ.attach_limits, Q.ATTACH_LIMITS_SQL),
    (DJ.audit_min_span, Q.AUDIT_MIN_SPAN_SQL), (DJ.report_dates, Q.REPORT_DATES_SQL),
    (WJ.weather_history_build, Q.WEATHER_HISTORY_BUILD_SQL),
    (WJ.weather_live_append, Q.WEATHER_LIVE_APPEND_SQL),
    (WJ.merge_weather_feeds, Q.MERGE_WEATHER_FEEDS_SQL),
    (WJ.live_weather_units, Q.LIVE_WEATHER_UNITS_SQL), (WJ.day_from_parts, Q.DAY_FROM_PARTS_SQL),
    (WJ.pending_days, Q.PENDING_DAYS_SQL), (WJ.pending_live_rows, Q.PENDING_LIVE_ROWS_SQL),
    (WJ.drop_incomplete, Q.DROP_INCOMPLETE_SQL), (WJ.stack_batches, Q.STACK_BATCHES_SQL),
    (PJ.normalize_indicators, PS.NORMALIZE_INDICATORS_SQL),
    (PJ.cluster_profile, PS.CLUSTER_PROFILE_SQL), (PJ.indicator_weights, PS.INDICATOR_WEIGHTS_SQL),
    (PJ.monthly_cluster_days, PS.MONTHLY_CLUSTER_DAYS_SQL),
    (PJ.forecast_clusters, PS.FORECAST_CLUSTERS_SQL), (PJ.outlier_scores, PS.OUTLIER_SCORES_SQL),
    (PJ.mode_anomalies, PS.MODE_ANOMALIES_SQL), (PJ.discretize, PS.DISCRETIZE_SQL),
    (PJ.range_table, PS.RANGE_TABLE_SQL), (PJ.explode_ranges, PS.EXPLODE_RANGES_SQL),
    (PJ.indicator_shares, PS.INDICATOR_SHARES_SQL), (PJ.format_profile, PS.FORMAT_PROFILE_SQL),
    (PJ.rescale_profile, PS.RESCALE_PROFILE_SQL), (PJ.clean_labels, PS.CLEAN_LABELS_SQL),
    (PJ.label_ordinal_table, PS.LABEL_ORDINAL_SQL),
    (IJ.instrument_ingest, IS.INSTRUMENT_INGEST_SQL),
    (IJ.instrument_quarantine, IS.INSTRUMENT_QUARANTINE_SQL),
    (IJ.instrument_daily_values, IS.INSTRUMENT_DAILY_VALUES_SQL),
    (IJ.first_non_null_daily, IS.FIRST_NON_NULL_DAILY_SQL), (IJ.label_domain, IS.LABEL_DOMAIN_SQL),
    (IJ.filter_members, IS.FILTER_MEMBERS_SQL),
    (IJ.equal_frequency_bins, IS.EQUAL_FREQUENCY_BINS_SQL),
    (IJ.plant_day_instruments, IS.PLANT_DAY_INSTRUMENTS_SQL),
    (MJ.candidate_predictors, MS.CANDIDATE_PREDICTORS_SQL),
    (MJ.confusion_matrix, MS.CONFUSION_MATRIX_SQL), (MJ.confusion_long, MS.CONFUSION_LONG_SQL),
    (MJ.predictor_bounds, MS.PREDICTOR_BOUNDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, root_small, job, sql):
    df = job(spark, root_small)
    columns = df.columns if job is not DJ.daily_plant_table else [
        "plant_id", "day", "period", "eff_bod5_conc", "inf_flow", "precip_mm"]
    assert_same(df, root_small, sql, columns)


def test_refresh_equals_full_build(spark, root_small, tmp_path):
    import datetime

    from plantflow.plans import refresh_jobs

    store = str(tmp_path / "table")
    since = datetime.datetime(2024, 6, 30)
    first = refresh_jobs.daily_plant_table_refresh(spark, root_small, since=since, store=None)
    full = DJ.daily_plant_table(spark, root_small).select(*first.columns)
    assert first.exceptAll(full).count() == 0 and full.exceptAll(first).count() == 0
    refresh_jobs.refresh(spark, root_small, store, since)
    again = refresh_jobs.refresh(spark, root_small, store, since).drop("month")
    assert again.count() == full.count()


def test_train_targets_skips_stored_targets(spark, root_small, tmp_path):
    from plantflow.plans import report_jobs

    store = str(tmp_path / "models")
    first = report_jobs.train_targets(spark, root_small, store=store)
    n = first.count()
    assert n > 0
    second = report_jobs.train_targets(spark, root_small, store=store)
    assert second.count() == n
    rules = spark.read.parquet(f"{store}/rules")
    totals = rules.selectExpr("plant_id", "target", "n_train",
                              "aggregate(counts, 0L, (a, c) -> a + c.n) AS n")
    per_model = totals.groupBy("plant_id", "target", "n_train").sum("n").collect()
    assert all(r["n_train"] == r["sum(n)"] for r in per_model)


def test_quality_report_writes_every_part(spark, root_small, tmp_path):
    from plantflow.plans import report_jobs

    listing = report_jobs.quality_report(spark, root_small, path=str(tmp_path / "report"))
    parts = {r["part"] for r in listing.collect()}
    assert parts == {"labels", "profile", "weights", "monthly", "forecast", "outliers"}
    labels = spark.read.parquet(str(tmp_path / "report" / "labels"))
    scores = spark.read.parquet(str(tmp_path / "report" / "outliers"))
    assert scores.filter("score < 0 OR score > 1").count() == 0
    assert labels.count() == scores.count()


def test_rule_table_scores_like_the_stored_model(spark, root_small, tmp_path):
    from pyspark.sql import functions as F

    path, inputs = MJ.fit_models(spark, root_small, model_path=str(tmp_path / "models"))
    leaves = MJ.load_leaves(spark, path)
    history = MJ.score_rows(leaves, inputs)
    rules = MJ.rule_table_scores(
        inputs.rows, leaves.select("plant_id", "target", "condition", "prediction", "counts"))
    joined = history.join(rules, ["plant_id", "target", "day"])
    assert joined.count() == history.count()
    assert joined.filter(F.exists("predictors", lambda v: v.isNull())).count() > 0
    assert joined.filter(F.col("predicted") != F.col("prediction")).count() == 0
    summary = {(r["plant_id"], r["target"]): r for r in TR.tree_summary(leaves).collect()}
    for r in summary.values():
        assert 0 < r["train_accuracy"] <= 1 and r["depth"] <= 4
