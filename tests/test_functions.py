import datetime

from pyspark.sql import functions as F

from plantflow.functions.labels import clean_label, label_ordinal
from plantflow.functions.measures import mass_load, round_half_even, safe_ratio, strict_mean, truncate_scaled
from plantflow.functions.parsing import coerce_number, day_from_parts, parse_day, report_day


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_day_forms(spark):
    rows = [("2019-01-05 13:00:00",), ("2019-01-05",), (" 05/01/2019 ",), ("total",),
            ("2019-02-30",), ("",), (None,), ("2019-1-5",)]
    got = _one(spark, parse_day(F.col("t")), rows, "t string")
    d = datetime.date(2019, 1, 5)
    assert got == [d, d, d, None, None, None, None, None]


def test_coerce_number_rejects_junk(spark):
    rows = [("2.5",), (" 12.5 ",), ("1,5",), ("<5",), ("1d",), ("7f",), ("NaN",), ("inf",),
            ("#DIV/0!",), ("-",), ("n/a",), ("",), (None,), ("-3e2",), (".5",), ("1e999",)]
    got = _one(spark, coerce_number(F.col("t")), rows, "t string")
    assert got == [2.5, 12.5, None, None, None, None, None, None, None, None, None, None,
                   None, -300.0, 0.5, None]


def test_day_from_parts_never_fails(spark):
    rows = [(2020, 2, 29), (2019, 2, 29), (2019, 4, 31), (2019, 4, 0), (None, 1, 1)]
    got = _one(spark, day_from_parts(F.col("y"), F.col("m"), F.col("d")), rows,
               "y int, m int, d int")
    assert got == [datetime.date(2020, 2, 29), None, None, None, None]


def test_report_day_two_digit_years(spark):
    rows = [("5/1/18",), ("5/1/18 12:00 AM",), ("12/31/98",), ("1/1/68",), ("junk",)]
    got = _one(spark, report_day(F.col("t")), rows, "t string")
    assert got == [datetime.date(2018, 5, 1), datetime.date(2018, 5, 1),
                   datetime.date(1998, 12, 31), datetime.date(2068, 1, 1), None]


def test_measure_arithmetic(spark):
    df = spark.createDataFrame([(200.0, 150000.0, 10.0, 0.0, 1.0, 2.0, 3.0),
                                (None, 1.0, 1.0, None, 1.0, None, 3.0)],
                               "c double, q double, n double, d double, a double, b double, e double")
    rows = df.select(mass_load(F.col("c"), F.col("q")), safe_ratio(F.col("n"), F.col("d")),
                     strict_mean(F.col("a"), F.col("b"), F.col("e"))).collect()
    assert tuple(rows[0]) == (30000.0, None, 2.0)
    assert tuple(rows[1]) == (None, None, None)


def test_truncated_unit_conversion(spark):
    rows = [(-0.27, 98.1, 0.29)]
    df = spark.createDataFrame(rows, "t double, p double, s double")
    got = df.select(truncate_scaled(F.col("t"), 10), truncate_scaled(F.col("p"), 100),
                    truncate_scaled(F.col("s"), 100)).first()
    assert tuple(got) == (-2, 9810, 28)


def test_labels(spark):
    rows = [("average(eff_bod5_conc)",), ("count_range2 [3.10 - 5.20]",), ("cluster_2",),
            ("range3 [4.00 - 6.00]",), ("other",), (None,)]
    cleaned = _one(spark, clean_label(F.col("t")), rows, "t string")
    assert cleaned[:4] == ["eff_bod5_conc", "range2", "cluster_2", "range3"]
    ords = _one(spark, label_ordinal(F.col("t")), rows, "t string")
    assert ords == [None, None, 2, 3, None, None]


def test_halves_round_to_the_even_digit(spark):
    got = spark.createDataFrame([(0.00005,), (0.00015,), (-0.00025,), (6.22425,), (None,)], "v double").select(
        round_half_even(F.col("v"), 4)).collect()
    assert [r[0] for r in got] == [0.0, 0.0002, -0.0002, 6.2242, None]
