import datetime

import pytest
from pyspark.sql import functions as F

from plantflow.operators import audit as A
from plantflow.operators import sheets as S
from plantflow.operators import weather as W

CELL_SCHEMA = ("file_id bigint, file_path string, plant_id bigint, sheet string, row_ord int, "
               "col_ord int, value string, uploaded_at timestamp_ntz")
T0 = datetime.datetime(2020, 1, 1)
T1 = datetime.datetime(2020, 2, 1)


def _cells(spark, rows):
    return spark.createDataFrame(
        [(f, "f.xlsx", 1, s, r, c, v, t) for f, s, r, c, v, t in rows], CELL_SCHEMA)


def test_catalog_names_repeats_and_blanks(spark):
    cells = _cells(spark, [
        (1, "ops", 3, 0, "Date", T0), (1, "ops", 3, 1, "pH", T0), (1, "ops", 3, 2, "PH", T0),
        (1, "ops", 3, 3, "pH", T0), (1, "ops", 3, 4, "  ", T0), (1, "ops", 6, 5, "1", T0)])
    got = {r["position"]: r["name"] for r in S.column_catalog(cells).collect()}
    assert got == {0: "Date", 1: "pH", 2: "PH", 3: "pH.1", 4: "Unnamed: 4", 5: "Unnamed: 5"}


def test_catalog_counts_dropped_leading_columns(spark):
    cells = _cells(spark, [
        (1, "instruments", 4, 0, "Tag", T0), (1, "instruments", 4, 2, "Timestamp", T0),
        (1, "instruments", 7, 4, "3", T0)])
    got = {r["position"]: r["name"] for r in S.column_catalog(cells).collect()}
    assert got == {0: "Timestamp", 1: "Unnamed: 3", 2: "Unnamed: 4"}


def test_dedup_takes_whole_latest_row(spark):
    # A day uploaded twice: the later file wins, and within a file the first row.
    cells = _cells(spark, [
        (1, "ops", 6, 0, "2020-01-05", T0), (1, "ops", 6, 1, "9", T0),
        (2, "ops", 6, 0, "2020-01-05", T1), (2, "ops", 7, 0, "05/01/2020", T1),
        (2, "ops", 7, 1, "5", T1)])
    chosen = S.dedup_first_row(S.data_rows(cells)).collect()
    assert len(chosen) == 1
    assert (chosen[0]["file_id"], chosen[0]["row_ord"], chosen[0]["n_candidates"]) == (2, 6, 3)


def test_strict_duplicate_audit_fails(spark):
    cells = _cells(spark, [(1, "ops", 6, 0, "2020-01-05", T0), (1, "ops", 7, 0, "2020-01-05", T0)])
    rows = S.data_rows(cells)
    assert A.audit_duplicate_keys(rows).count() == 1
    with pytest.raises(A.DuplicateKeyError):
        A.audit_duplicate_keys(rows, strict=True)


LIVE = ("station_id bigint, observed_at timestamp_ntz, rain_cm double, temp_c double, "
        "pres00_kpa double, pres07_kpa double, pres13_kpa double, pres18_kpa double, "
        "received_at timestamp_ntz")
HIST = ("station_id bigint, day date, precip_mm double, temp_tenths double, pres00 double, "
        "pres07 double, pres13 double, pres18 double")


def _live_row(day, received_day, rain=0.1, hour=9):
    return (7, datetime.datetime(2024, 3, day, hour), rain, 10.0, 99.0, 99.0, 99.0, 99.0,
            datetime.datetime(2024, 3, received_day, 12))


def test_append_new_days_only(spark):
    history = spark.createDataFrame(
        [(7, datetime.date(2024, 3, d), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0) for d in (9, 10)], HIST)
    live = spark.createDataFrame([
        _live_row(9, 9), _live_row(10, 10), _live_row(11, 11), _live_row(12, 12, rain=None),
        _live_row(13, 13), _live_row(14, 14)], LIVE)
    as_of = datetime.date(2024, 3, 14)
    out = W.weather_live_append(history, live, as_of)
    new = sorted(r["day"].day for r in out.filter("source = 'live'").collect())
    assert new == [11, 13]
    again = W.weather_live_append(out.drop("source"), live, as_of)
    assert again.filter("source = 'live'").count() == 0


def test_pending_days_none_when_up_to_date(spark):
    history = spark.createDataFrame(
        [(7, datetime.date(2024, 3, 13), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)], HIST)
    live = spark.createDataFrame([_live_row(13, 13)], LIVE)
    stations = spark.createDataFrame([(7,)], "station_id bigint")
    assert W.pending_days(history, live, stations, datetime.date(2024, 3, 14)).count() == 0
    days = W.pending_days(history, live, stations, datetime.date(2024, 3, 17)).collect()
    assert sorted(r["day"].day for r in days) == [14, 15, 16]


def test_history_build_drops_ambiguous_days(spark):
    schema = ("station_id bigint, feed string, source_file string, yr int, mon int, dy int, "
              "p24 double, tmed double, pres00 double, pres07 double, pres13 double, pres18 double")
    rows = []
    for dy in (1, 2):
        rows.append((7, "P24", "x", 2024, 1, dy, 1.0, None, None, None, None, None))
        rows.append((7, "TMED", "x", 2024, 1, dy, None, 100.0, None, None, None, None))
        rows.append((7, "PRES", "x", 2024, 1, dy, None, None, 1.0, 2.0, 3.0, 4.0))
    rows.append((7, "TMED", "x", 2024, 1, 2, None, 120.0, None, None, None, None))
    rows.append((7, "P24", "x", 2024, 4, 31, 1.0, None, None, None, None, None))
    history, rejects = W.weather_history_build(spark.createDataFrame(rows, schema))
    assert [r["day"].day for r in history.collect()] == [1]
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == ["ambiguous", "ambiguous", "invalid_date"]
    merged = W.merge_weather_feeds(spark.createDataFrame(rows, schema))
    assert merged.filter(F.dayofmonth("day") == 2).count() == 2


READINGS = ("reading_id bigint, plant_id bigint, tag string, read_at timestamp_ntz, "
            "value double, unit string, quality string, received_at timestamp_ntz")


def test_ingest_merges_redeliveries_and_quarantines(spark, tmp_path):
    from plantflow.operators import instruments as I
    from plantflow.plans.instrument_jobs import ingest

    t = datetime.datetime(2024, 1, 1, 8)
    rows = [(1, 10, " Inf_Flow", t, 5.0, "m3/h", "good", t),
            (1, 10, " Inf_Flow", t, 5.0, "m3/h", "good", t),
            (2, 10, "inf_flow", t, -9999.0, "m3/h", None, t),
            (3, 99, "inf_flow", t, 1.0, "m3/h", "good", t),
            (4, 10, "inf_flow", t, None, "m3/h", "good", t),
            (5, 10, "INF_FLOW", t, 2.0, "m3/h", "bad", t),
            (6, 10, "inf_flow", t, 3.0, "m3/h", None, t)]
    readings = spark.createDataFrame(rows, READINGS)
    plants = spark.createDataFrame([(10,)], "plant_id bigint")
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = sorted(r["reading_id"] for r in ingest(readings, plants, table, quarantine, "a").collect())
    assert first == [1, 6]
    assert ingest(readings, plants, table, quarantine, "a").count() == 2
    assert spark.read.parquet(quarantine).count() == 5
    counts = {r["reason"]: r["n"] for r in I.quarantine_counts(readings, plants).collect()}
    assert counts == {"duplicate": 1, "sentinel": 1, "unknown_plant": 1, "null_value": 1,
                      "bad_quality": 1}
    assert sum(counts.values()) + 2 == len(rows)


def test_ingest_is_whole_under_any_split(spark, tmp_path):
    from plantflow.plans.instrument_jobs import ingest

    t = datetime.datetime(2024, 1, 1, 8)
    good, bad = (1, 10, "a", t, 5.0, "m3/h", None, t), (2, 10, "a", t, None, "m3/h", None, t)
    plants = spark.createDataFrame([(10,)], "plant_id bigint")
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    batches = {"1": [good, bad], "2": [good, good, bad], "3": [bad, (3, 10, "a", t, 1.0, None, None, t)]}
    for name in ("1", "2", "3", "1", "2"):  # the last two are replays
        out = ingest(spark.createDataFrame(batches[name], READINGS), plants, table, quarantine, name)
    assert sorted(r["reading_id"] for r in out.collect()) == [1, 3]
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["duplicate"] * 4 + ["null_value"]


def test_quantile_edges_exact_and_approximate(spark):
    import random

    from plantflow.operators import instruments as I

    rnd = random.Random(11)
    t = datetime.datetime(2024, 1, 1)
    # A hot tag with many readings and a tag with a single value.
    values = [round(rnd.gauss(50, 15), 3) for _ in range(5000)]
    rows = [(i, 1, "hot", t, v, "u", None, t) for i, v in enumerate(values)]
    rows.append((99999, 1, "one", t, 7.0, "u", None, t))
    clean = I.clean_readings(spark.createDataFrame(rows, READINGS),
                             spark.createDataFrame([(1,)], "plant_id bigint"))
    exact = {r["tag"]: r for r in I.equal_frequency_edges(clean).collect()}
    ordered = sorted(values)
    n = len(ordered)
    want = [ordered[-(-q * n // 5) - 1] for q in range(1, 5)]
    assert exact["hot"]["n"] == n and exact["hot"]["edges"] == want
    assert exact["one"]["edges"] == [7.0] * 4
    approx = {r["tag"]: r for r in I.equal_frequency_edges_approx(clean).collect()}
    assert approx["hot"]["n"] == n
    edges = approx["hot"]["edges"]
    assert edges == sorted(edges)
    for q, e in enumerate(edges, 1):
        lo = sum(1 for v in ordered if v < e) + 1
        hi = sum(1 for v in ordered if v <= e)
        target = q * n / 5
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_named_period_excludes_start_custom_range_includes_it(spark):
    from plantflow.operators import periods as P

    days = spark.createDataFrame([(1, datetime.date(2020, 1, d)) for d in (1, 2, 31)],
                                 "plant_id bigint, day date")
    periods = spark.createDataFrame([("p", datetime.date(2020, 1, 1), None)],
                                    "period string, start_excl date, end_incl date")
    named = P.filter_period(days, periods, "p", datetime.date(2020, 2, 1))
    assert sorted(r["day"].day for r in named.collect()) == [2, 31]
    assert P.filter_period(days, periods, "p", datetime.date(2020, 1, 31)).count() == 1
    custom = P.slice_range(days, "01/01/2020", "02/01/2020")
    assert sorted(r["day"].day for r in custom.collect()) == [1, 2]
    tagged = P.tag_periods(days, periods, datetime.date(2020, 2, 1))
    assert tagged.count() == 2
    with pytest.raises(ValueError):
        P.slice_range(days, "2020-01-01", "02/01/2020")


def test_absent_mapped_column_is_reported_by_both_audits(spark):
    cells = _cells(spark, [
        (1, "ops", 3, 0, "Date", T0), (1, "ops", 3, 1, "FLOW IN", T0),
        (1, "ops", 6, 0, "2020-01-05", T0), (1, "ops", 6, 1, "n/a", T0)])
    column_map = spark.createDataFrame(
        [("influent", 0, "Date", "day"), ("influent", 1, "FLOW IN", "inf_flow"),
         ("influent", 2, "pH", "inf_ph"), ("influent", 3, None, "inf_spare")],
        "section string, ord int, source string, target string")
    missing = A.audit_missing_columns(S.column_catalog(cells), column_map).collect()
    assert sorted(r["source"] for r in missing) == ["pH"]
    empty = {r["target"]: r["reason"] for r in A.audit_all_null(cells, column_map).collect()}
    assert empty == {"inf_flow": "empty", "inf_ph": "missing", "inf_spare": "missing"}


def test_mapped_cells_equal_names_worked_out_from_all_cells(spark):
    """The index of header rows names columns as a pass over all cells does."""
    at = datetime.datetime(2020, 1, 1)
    headers = {1: ["day", "flow", "flow", " ", None, "other"], 2: ["day", "other", "flow"], 3: []}
    cells = spark.createDataFrame(
        [(f, 1, "ops", 3, c, h, at) for f, names in headers.items() for c, h in enumerate(names) if h is not None]
        + [(f, 1, "ops", r, c, f"{f}{r}{c}", at) for f in headers for r in (6, 7) for c in range(7)],
        "file_id bigint, plant_id bigint, sheet string, row_ord int, col_ord int, value string, uploaded_at timestamp")
    column_map = spark.createDataFrame(
        [("influent", i, source, target) for i, (source, target) in enumerate(
            [("flow", "a"), ("flow", "again"), ("flow.1", "b"), ("Unnamed: 3", "c"), ("Unnamed: 4", "d"), (None, "e")])],
        "section string, ord int, source string, target string")
    mapping = S.mapping_by_sheet(column_map).select(F.col("source").alias("name"), "target")
    key = ("file_id", "row_ord", "position", "value", "target")
    expected = S.named_data_cells(cells).join(mapping, "name").select(*key).collect()
    got = S.mapped_data_cells(cells, column_map)
    assert got.where("position = 0").count() == 6
    got = got.select(*key[:4], F.explode("targets").alias("target")).collect()
    # Two rows each of 5, 4 and 2 mapped columns.
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected)) and len(got) == 22
