import datetime
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantflow.operators import weather as W
from plantflow.sources.history import write_history
from plantflow.sources.period_csv import read_period_csv, write_period_csv
from plantflow.sources.weather_files import read_weather_files
from plantflow.sources.workbooks import decode_workbook, read_workbooks
from plantflow.streaming.weather_stream import LIVE_SCHEMA, run_weather_stream


ARROW_LIVE = pa.schema([("station_id", pa.int64()), ("observed_at", pa.timestamp("us")),
                        ("rain_cm", pa.float64()), ("temp_c", pa.float64()),
                        ("pres00_kpa", pa.float64()), ("pres07_kpa", pa.float64()),
                        ("pres13_kpa", pa.float64()), ("pres18_kpa", pa.float64()),
                        ("received_at", pa.timestamp("us"))])


def _scratch():
    return tempfile.mkdtemp(prefix="plantflow-test-")


def test_period_csv_round_trip(spark):
    rows = [("period2", 1, datetime.date(2020, 1, d), float(d) if d != 2 else None, 0.5 * d)
            for d in (3, 1, 2)]
    df = spark.createDataFrame(rows, "period string, plant_id bigint, day date, a double, b double")
    path = os.path.join(_scratch(), "out")
    written = write_period_csv(df, {"a": "mg/l"}, path).collect()
    assert [(r["period"], r["plant_id"], r["n_days"]) for r in written] == [("period2", 1, 3)]
    folder = os.path.join(path, "period=period2", "plant_id=1")
    text = "".join(open(os.path.join(folder, f), encoding="iso-8859-1").read()
                   for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    lines = text.splitlines()
    assert lines[0] == "day,a,b" and lines[1] == ",mg/l,"
    assert [ln.split(",")[0] for ln in lines[2:]] == ["2020-01-01", "2020-01-02", "2020-01-03"]
    back, units = read_period_csv(spark, path)
    got = sorted((r["day"], r["a"], r["b"]) for r in back.collect())
    assert got == sorted((r[2], r[3], r[4]) for r in rows)
    assert {r["variable"]: r["unit"] for r in units.collect()} == {"a": "mg/l", "b": None}
    write_period_csv(df.filter("day > '2020-01-01'"), {}, path)
    back, _ = read_period_csv(spark, path)
    assert back.count() == 2


def test_history_rebuild_and_refresh(spark):
    schema = "station_id bigint, day date, precip_mm double"
    full = spark.createDataFrame([(1, datetime.date(y, 1, 1), float(y)) for y in (2022, 2023)],
                                 schema)
    path = os.path.join(_scratch(), "hist")
    write_history(full, path, "rebuild")
    write_history(full, path, "rebuild")
    assert spark.read.parquet(path).count() == 2
    update = spark.createDataFrame([(1, datetime.date(2023, 6, 1), 9.0)], schema)
    write_history(update, path, "refresh")
    got = sorted((r["day"], r["year"]) for r in spark.read.parquet(path).collect())
    assert got == [(datetime.date(2022, 1, 1), 2022), (datetime.date(2023, 6, 1), 2023)]


def test_many_weather_files_are_not_looked_up_one_by_one(spark, tmp_path):
    month = tmp_path / "2024" / "05"
    month.mkdir(parents=True)
    for station in range(40):
        (month / f"p24_{station}.csv").write_text(f"yr;mon;dy;p24\n2024;5;1;{station}.5\n2024;5;x;\n")
    (month / "tmed_1.csv").write_text("yr;mon;dy;tmed\n2024;5;1;7\n")
    context = spark.sparkContext
    context.setJobGroup("weather-files", "look up and read")
    try:
        lines = read_weather_files(spark, str(tmp_path), ["P24"])
        jobs = context.statusTracker().getJobIdsForGroup("weather-files")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for j in jobs for s in context.statusTracker().getJobInfo(j).stageIds]
    assert sum(context.statusTracker().getStageInfo(s).numTasks for s in stages) < 40
    got = sorted((r.station_id, r.source_file, r.yr, r.dy or 0, r.p24) for r in lines.collect())
    assert got == sorted((s, f"2024/05/p24_{s}.csv", 2024, *v) for s in range(40) for v in ((1, s + 0.5), (0, None)))


def _xlsx(cells, from_1904=0):
    # A minimal workbook made up for the test: one sheet with shared and inline strings.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f'<workbookPr date1904="{from_1904}"/>'
                   '<sheets><sheet name="ops" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/styles.xml",
                   '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                   '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
                   '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
                   '</cellXfs></styleSheet>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>Date</t></si><si><r><t>BOD5 </t></r><r><t>in</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   f'<sheetData>{cells}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells(spark):
    data = _xlsx('<row r="4"><c r="A4" t="s"><v>0</v></c><c r="B4" t="s"><v>1</v></c></row>'
                 '<row r="7"><c r="A7" t="inlineStr"><is><t>2019-01-05</t></is></c>'
                 '<c r="B7"><v>12.5</v></c><c r="C7" t="e"><v>#DIV/0!</v></c>'
                 '<c r="AA7"/></row>')
    got = sorted(decode_workbook(data))
    assert got == [("ops", 3, 0, "Date", False), ("ops", 3, 1, "BOD5 in", False), ("ops", 6, 0, "2019-01-05", False),
                   ("ops", 6, 1, "12.5", True), ("ops", 6, 2, "#DIV/0!", False)]
    folder = _scratch()
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(data)
    cells = read_workbooks(spark, os.path.join(folder, "*.xlsx"))
    assert cells.count() == 5
    assert cells.filter(F.col("col_ord") == 2).first()["value"] == "#DIV/0!"


@pytest.mark.parametrize("from_1904, serial", [(0, 43470), (1, 42008)])
def test_workbook_dates_in_both_date_systems(from_1904, serial):
    data = _xlsx(f'<row r="7"><c r="A7" s="1"><v>{serial}</v></c><c r="B7" s="2"><v>{serial}.75</v></c>'
                 f'<c r="C7" s="3"><v>{serial}</v></c><c r="D7"><v>{serial}</v></c></row>', from_1904)
    assert [cell[3:] for cell in decode_workbook(data)] == [
        ("2019-01-05 00:00:00", False), ("2019-01-05 18:00:00", False), (str(serial), True), (str(serial), True)]


def _live_files(folder, batches):
    os.makedirs(folder, exist_ok=True)
    names = [f.name for f in LIVE_SCHEMA.fields]
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=ARROW_LIVE)
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _obs(day, received, rain=0.1):
    return (7, datetime.datetime(2024, 3, day, 8), rain, 10.0, 99.0, 99.0, 99.0, 99.0,
            datetime.datetime(2024, 3, received, 9))


def test_weather_stream_sequential_and_restartable(spark):
    history = spark.createDataFrame(
        [(7, datetime.date(2024, 3, 1), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "station_id bigint, day date, precip_mm double, temp_tenths double, pres00 double, "
        "pres07 double, pres13 double, pres18 double")
    first = [[_obs(2, 2), _obs(4, 4)], [_obs(3, 5), _obs(5, 5, rain=None)]]
    second = [[_obs(6, 6), _obs(6, 7, rain=0.5)], [_obs(8, 8)]]
    as_of = datetime.date(2024, 3, 8)
    base = _scratch()
    source = os.path.join(base, "in")
    _live_files(source, first)
    run_weather_stream(spark, source, history, os.path.join(base, "out"), as_of)
    _live_files(source, first + second)
    out = run_weather_stream(spark, source, history, os.path.join(base, "out"), as_of)
    live = sorted((r["day"].day, r["precip_mm"]) for r in out.filter("source = 'live'").collect())
    # Day 3 arrives after day 4 and is ignored; day 5 is incomplete; the second
    # day-6 row arrives after the first; day 8 is not before the run date.
    assert live == [(2, 1.0), (4, 1.0), (6, 1.0)]
    again = run_weather_stream(spark, source, history, os.path.join(base, "out"), as_of)
    assert again.count() == out.count()
    stored = spark.read.parquet(os.path.join(base, "out", "history"))
    assert stored.count() == 4
    assert W.MEASURES[0] in stored.columns


ARROW_READINGS = pa.schema([("reading_id", pa.int64()), ("plant_id", pa.int64()),
                            ("tag", pa.string()), ("read_at", pa.timestamp("us")),
                            ("value", pa.float64()), ("unit", pa.string()),
                            ("quality", pa.string()), ("received_at", pa.timestamp("us"))])


def _reading_files(folder, batches, start=0):
    os.makedirs(folder, exist_ok=True)
    names = ARROW_READINGS.names
    for i, rows in enumerate(batches, start):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in rows],
                                            schema=ARROW_READINGS), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _reading(rid, day, hour, value, received_day, tag="inf_flow", plant=1):
    return (rid, plant, tag, datetime.datetime(2024, 5, day, hour), value, "m3/h", "good",
            datetime.datetime(2024, 5, received_day, hour))


def test_instrument_stream_closes_days_and_drops_late(spark):
    from plantflow.streaming.instrument_stream import run_instrument_stream

    plants = spark.createDataFrame([(1,)], "plant_id bigint")
    first = [[_reading(1, 1, 8, 1.0, 1), _reading(2, 1, 9, 3.0, 1), _reading(2, 1, 9, 3.0, 1)],
             [_reading(3, 1, 10, 5.0, 3), _reading(4, 2, 8, 7.0, 3)]]
    second = [[_reading(5, 1, 11, 100.0, 4), _reading(6, 6, 8, 2.0, 6)],
              [_reading(7, 7, 8, 4.0, 7, tag=" INF_FLOW")]]
    base = _scratch()
    source = os.path.join(base, "in")
    _reading_files(source, first)
    run_instrument_stream(spark, source, plants, os.path.join(base, "out"))
    _reading_files(source, second, start=len(first))
    daily, late = run_instrument_stream(spark, source, plants, os.path.join(base, "out"))
    got = {(r["day"].day, r["tag"]): (r["n"], r["mean_value"]) for r in daily.collect()}
    # Reading 5 arrives three days after its day and is late; reading 2 came twice.
    assert got == {(1, "inf_flow"): (3, 3.0), (2, "inf_flow"): (1, 7.0),
                   (6, "inf_flow"): (1, 2.0), (7, "inf_flow"): (1, 4.0)}
    assert late.first()["late"] == 1
    closed = spark.read.parquet(os.path.join(base, "out", "daily"))
    assert sorted(r["day"].day for r in closed.collect()) == [1, 2]


def test_open_days_are_read_alone_and_no_day_is_lost(spark):
    from plantflow.streaming.instrument_stream import first_open_day, run_instrument_stream

    plants = spark.createDataFrame([(1,)], "plant_id bigint")
    # Made-up readings; number 3 is dated eight days after its reception, which closes days too early.
    files = [[_reading(1, 1, 8, 1.0, 1)], [_reading(2, 9, 8, 2.0, 9)], [_reading(3, 18, 8, 3.0, 10)],
             [_reading(4, 10, 8, 4.0, 11)], [_reading(5, 12, 8, 5.0, 12)]]
    for given, since, days in ((files[:2], 2, [1, 9]), (files, 7, [1, 9, 10, 12, 18])):
        base = _scratch()
        source = os.path.join(base, "in")
        _reading_files(source, given)
        daily, _ = run_instrument_stream(spark, source, plants, os.path.join(base, "out"))
        closed = spark.read.parquet(os.path.join(base, "out", "daily"))
        assert first_open_day(spark, source, closed).day == since
        assert sorted(r["day"].day for r in daily.collect()) == days
