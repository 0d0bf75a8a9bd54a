"""Instrument feed jobs: landing the clean readings table, quarantine,
daily statistics per tag and value ranges."""

from __future__ import annotations

import datetime
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.operators import instruments as I
from plantflow.plans import daily_table as D
from plantflow.sources.tables import fresh_path, materialize, read_table

CLEAN_COLUMNS = ("reading_id", "plant_id", "tag", "day", "read_at", "value", "unit",
                 "quality", "received_at")

# Tags widened into the analysis table by default.
DAY_TAGS = ("inf_flow", "r1_do_z1", "blower1_air")


def _readings(spark, root):
    return read_table(spark, root, "instrument_readings")


def _plants(spark, root):
    return read_table(spark, root, "plants")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest(readings: DataFrame, plants: DataFrame, table_path: str,
           quarantine_path: str, batch: str) -> DataFrame:
    """Merge the readings of delivery ``batch`` into the clean table at ``table_path``.

    Only reading_ids not yet stored are appended, partitioned by month of
    read_at.  Every other row goes to the quarantine table with its reason; a
    copy of a reading from another batch is a ``duplicate``.  So clean and
    quarantined rows add up to the input however it is split into batches, and
    running a batch again under its name leaves both tables unchanged.
    """
    spark = readings.sparkSession
    clean = I.clean_readings(readings, plants).withColumn(
        "month", F.date_format("read_at", "yyyy-MM"))
    stored, kept = _existing(spark, table_path), _existing(spark, quarantine_path)
    seen = None
    if stored is not None:
        # Only the months that the batch spans can hold its readings.
        span = readings.agg(*[F.date_format(f("read_at"), "yyyy-MM") for f in (F.min, F.max)]).first()
        stored = stored.filter(F.col("month").between(*[F.lit(m) for m in span])).select("reading_id", "batch")
        seen = stored.filter(F.col("batch") != batch).select("reading_id")
    if kept is not None:
        earlier = kept.filter((F.col("batch") != batch) & (F.col("reason") != "duplicate")).select("reading_id")
        seen = earlier if seen is None else seen.unionByName(earlier)
        clean = clean.join(earlier, "reading_id", "left_anti")
    # Computed before the tables change, as it depends on them.
    rejected = materialize(I.rejected_rows(readings, plants, seen).withColumn("batch", F.lit(batch)))
    if stored is not None:
        clean = clean.join(stored.select("reading_id"), "reading_id", "left_anti")
    (clean.withColumn("batch", F.lit(batch)).repartitionByRange("month", "reading_id")
     .write.mode("append").partitionBy("month").parquet(table_path))
    rejected.write.mode("overwrite").parquet(f"{quarantine_path}/delivery={quote(batch, safe='')}")
    return spark.read.parquet(table_path).select(*CLEAN_COLUMNS)


def instrument_ingest(spark: SparkSession, root: str, table_path: str | None = None,
                      quarantine_path: str | None = None, batch: str = "feed") -> DataFrame:
    """The clean readings table after landing the feed."""
    base = fresh_path(spark, "instruments")
    return ingest(_readings(spark, root), _plants(spark, root),
                  table_path or f"{base}/clean", quarantine_path or f"{base}/quarantine", batch)


def instrument_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected instrument rows per plant, tag and reason."""
    return I.quarantine_counts(_readings(spark, root), _plants(spark, root))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return I.clean_readings(_readings(spark, root), _plants(spark, root))


def instrument_daily_values(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics of every tag per plant from the clean readings."""
    return I.daily_values(clean_readings(spark, root))


def first_non_null_daily(spark: SparkSession, root: str) -> DataFrame:
    """First non-null reading per plant, day and tag."""
    return I.first_non_null_daily(_readings(spark, root))


def label_domain(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct tags per plant."""
    return I.label_domain(_readings(spark, root))


def filter_members(spark: SparkSession, root: str, tags=(" Inf_Flow", "R1_DO_Z1 ")) -> DataFrame:
    """Readings of the chosen tags, whatever their case or padding."""
    return I.filter_members(_readings(spark, root), list(tags))


def equal_frequency_bins(spark: SparkSession, root: str) -> DataFrame:
    """Exact quintile edges of every clean tag per plant."""
    return I.equal_frequency_edges(clean_readings(spark, root))


def equal_frequency_bins_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quintile edges (rank error within 1 % of n)."""
    return I.equal_frequency_edges_approx(clean_readings(spark, root))


def plant_day_instruments(spark: SparkSession, root: str, tags=DAY_TAGS,
                          as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Analysis rows widened with the day's mean of chosen tags."""
    wanted = [t.strip().lower() for t in tags]
    daily = (instrument_daily_values(spark, root).filter(F.col("tag").isin(*wanted))
             .groupBy("plant_id", "day")
             .agg(*[F.max(F.when(F.col("tag") == t, F.col("mean_value"))).alias(t)
                    for t in wanted]))
    d0 = D.plant_days(spark, root, as_of).select("plant_id", "day")
    out = d0.join(daily, ["plant_id", "day"], "left")
    return out.select("plant_id", "day", *[F.col(t).alias(f"{t}_mean") for t in wanted])
