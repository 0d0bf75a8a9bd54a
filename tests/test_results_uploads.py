"""Result documents, backtest, upload report and range export."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from plantflow.operators import models as M
from plantflow.plans import daily_table as D
from plantflow.plans import export_jobs, model_jobs, result_documents, sheet_jobs
from plantflow.sources.period_csv import read_range_csv, write_range_csv
from plantflow.sources.tables import read_table

# Results made up for the test, with odd names, nulls and an empty list.
DOCUMENTS = {
    (1, "eff (mg/l)"): [
        [{"Condition": "", "Prediction": "range1 [0.00 - 1.00]", "count_range1 [0.00 - 1.00]": 3, "count_range2": 0}],
        [{"predicted": "pred range2", "true range1": 0, "true range2": 7}, {"predicted": "pred range1", "true range1": 2, "true range2": 1}],
        [{"Attribute": "a b", "Weight": 0.1}, {"Attribute": "c", "Weight": 1e-07}],
        [{"Fecha": "2020-02-29", "eff (mg/l)": None, "prediction(eff (mg/l))": "range1", "a b": None, "c": 12345678.25}],
        [{"Name": "a b", "Values": "range1 [0 - 1], range2 [1 - 2]"}],
    ],
    (2, "t"): [[], [], [], [{"Fecha": "2020-01-01", "t": "x \"y\"", "prediction(t)": None}], []],
}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*key, json.dumps(doc)) for key, doc in DOCUMENTS.items()], "plant_id long, target string, document string")


def test_flat_fields_rebuild_every_document(documents):
    found = {key: [{} for _ in doc] for key, doc in DOCUMENTS.items()}
    for r in result_documents.flatten_documents(documents).collect():
        assert r.text is None or r.number is None
        found[r.plant_id, r.target][r.part].setdefault(r.record, {})[r.field] = r.number if r.text is None else r.text
    assert {key: [[part[i] for i in sorted(part)] for part in doc] for key, doc in found.items()} == DOCUMENTS


def test_result_tables_are_typed(spark, documents, tmp_path):
    path, _ = result_documents.store_results(documents, str(tmp_path / "results"))
    rules, confusion, weights, scores, ranges = (spark.read.parquet(f"{path}/{t}") for t in result_documents.RESULT_TABLES)
    assert rules.first().asDict()["counts"] == {"range1 [0.00 - 1.00]": 3, "range2": 0}
    assert {r.predicted: r.counts for r in confusion.collect()} == {"pred range2": {"range1": 0, "range2": 7}, "pred range1": {"range1": 2, "range2": 1}}
    assert {r.predictor: r.weight for r in weights.collect()} == {"a b": 0.1, "c": 1e-07}
    score = scores.where("plant_id = 1").first()
    assert (score.day, score.actual, score.predicted) == (datetime.date(2020, 2, 29), None, "range1")
    assert score.predictors == {"a b": None, "c": 12345678.25} and ranges.count() == 1
    assert result_documents.stored_records(spark, path).count() == 8


def test_later_values_take_the_nearest_earlier_range(spark):
    def rows(values):
        return spark.createDataFrame([(p, datetime.date(2020, 1, 1 + i), v, 5.0) for i, (p, v) in enumerate(values)],
                                     "plant_id long, day date, m double, same double")
    earlier = rows([(1, 0.0), (1, 10.0), (2, None)])
    later = rows([(1, -5.0), (1, 3.0), (1, 99.0), (1, None), (2, 1.0)])
    labels = M.class_labels(later, ["m", "same"], 5, learnt_from=earlier).orderBy("day").collect()
    assert [r["class"] and r["class"][:6] for r in labels if r.target == "m"] == ["range1", "range2", "range5", None, None]
    assert {r["class"][:6] for r in labels if r.target == "same"} == {"range1"}


def test_backtest_learns_from_earlier_days_alone(spark, root_medium):
    cut = datetime.date(2020, 12, 31)
    rows = D.period_rows(spark, root_medium).checkpoint()
    earlier, later = rows.where(F.col("day") <= F.lit(cut)), rows.where(F.col("day") > F.lit(cut))
    inputs = model_jobs.ModelInputs(spark, root_medium, targets=["eff_bod5_conc", M.REGIME_TARGET], rows=earlier)
    leaves = model_jobs.load_leaves(spark, model_jobs.fit_models(spark, root_medium, inputs=inputs)[0])
    found = {(r.plant_id, r.target): r for r in model_jobs.backtest(leaves, inputs, later).collect()}
    assert found
    sizes = {(r.plant_id, r.target): r.n_train for r in leaves.collect()}
    classes = M.class_labels(later, inputs.targets, inputs.bins, learnt_from=earlier).where("class IS NOT NULL")
    tests = {(r.plant_id, r.target): r["count"] for r in classes.groupBy("plant_id", "target").count().collect()}
    for key, r in found.items():
        assert (r.n_train, r.n_test) == (sizes[key], tests[key])
        for share in (r.accuracy, r.baseline):
            assert 0 <= share <= 1 and share * r.n_test == pytest.approx(round(share * r.n_test))


def test_upload_report_accounts_for_every_row(spark, root_medium, tmp_path):
    path = str(tmp_path / "quarantine")
    report = sheet_jobs.upload_report(spark, root_medium, path).collect()
    assert len(report) == read_table(spark, root_medium, "sheet_cells").select("file_id").distinct().count()
    assert sum(r.data_rows - r.undated_rows - r.replaced_rows for r in report) == sheet_jobs.dedup_first_row(spark, root_medium).count()
    assert sum(r.lost_values + r.undated_rows for r in report) == spark.read.parquet(path).count()
    # The same lost values, from the mapped values of every section.
    mapped, days = sheet_jobs.select_mapped(spark, root_medium), sheet_jobs.parse_day(spark, root_medium).where("day IS NOT NULL")
    numbers = sheet_jobs.coerce_numeric(spark, root_medium).where("number IS NULL").select("value").distinct()
    sheet = F.when(F.col("section").isin("instruments", "lab"), F.col("section")).otherwise("ops")
    lost = (mapped.where("trim(value) <> ''").withColumn("sheet", sheet).join(days, ["file_id", "sheet", "row_ord"], "left_semi")
            .join(numbers, "value", "left_semi").groupBy("file_id").count())
    assert {r.file_id: r["count"] for r in lost.collect()} == {r.file_id: r.lost_values for r in report if r.lost_values}


def test_range_files_hold_each_plants_own_units(spark, tmp_path):
    path = str(tmp_path / "range")
    days = [(1, "2020-01-02", 1.5, None), (1, "2020-01-01", None, 2.0), (2, "2020-01-01", 0.1, 1e-7)]
    df = spark.createDataFrame(days, "plant_id long, day string, a double, b double").withColumn("day", F.to_date("day"))
    units = spark.createDataFrame([(1, "a", "mg/l"), (2, "a", "µS/cm"), (2, "b", None), (3, "a", "x")], "plant_id long, variable string, unit string")
    write_range_csv(df, units, path)
    found = {(r.plant_id, str(r.day), r.variable): (r.value, r.unit) for r in read_range_csv(spark, path, ["a", "b"]).collect()}
    assert found == {(p, d, v): (x, {(1, "a"): "mg/l", (2, "a"): "µS/cm"}.get((p, v))) for p, d, *both in days for v, x in zip("ab", both)}
    write_range_csv(df.where("plant_id = 2"), units, path)
    assert {r.plant_id for r in read_range_csv(spark, path, ["a", "b"]).collect()} == {2}
    write_range_csv(df.where("plant_id = 9"), units, path)
    assert read_range_csv(spark, path, ["a", "b"]).count() == 0


def test_custom_range_keeps_other_ranges(spark, root_small, tmp_path):
    path = str(tmp_path / "ranges")
    both = [export_jobs.custom_range_export(spark, root_small, *bounds, path=path) for bounds in (("15/06/2018", "30/06/2022"), ("01/01/2019", "31/12/2019"))]
    rows = D.period_rows(spark, root_small).where("day BETWEEN '2018-06-15' AND '2022-06-30'")
    assert both[0].count() == rows.count() * (len(rows.columns) - 2 - ("station_id" in rows.columns)) > both[1].count()
    with pytest.raises(ValueError):
        export_jobs.custom_range_export(spark, root_small, "2018-06-15", path=path)
