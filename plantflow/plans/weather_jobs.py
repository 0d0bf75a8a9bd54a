"""Jobs over the weather archive and the live weather feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.operators import audit as A
from plantflow.operators import weather as W
from plantflow.sources.history import write_history
from plantflow.sources.tables import fresh_path, read_table


def _archive(spark, root):
    return read_table(spark, root, "weather_archive")


def _live(spark, root):
    return read_table(spark, root, "weather_live")


def day_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of every archive line (NULL when the parts form none)."""
    return W.archive_days(_archive(spark, root)).select(
        "station_id", "feed", "yr", "mon", "dy", "day")


def merge_weather_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Rain, temperature and pressure feeds joined day by day, unchecked."""
    return W.merge_weather_feeds(_archive(spark, root))


def weather_history_build(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and day holding all three feeds."""
    history, _ = W.weather_history_build(_archive(spark, root))
    return history


def weather_history_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines left out of the history: impossible dates and
    station days a feed holds more than once."""
    _, rejects = W.weather_history_build(_archive(spark, root))
    return rejects


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Live observations with every measure present."""
    return W.drop_incomplete(_live(spark, root))


def live_weather_units(spark: SparkSession, root: str) -> DataFrame:
    """Live observations in archive units."""
    return W.live_weather_units(_live(spark, root))


def pending_days(spark: SparkSession, root: str,
                 as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Days each serving station still lacks, up to yesterday."""
    history = weather_history_build(spark, root)
    return W.pending_days(history, _live(spark, root), read_table(spark, root, "plants"), as_of)


def pending_live_rows(spark: SparkSession, root: str,
                      as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Live rows dated on a day their station still lacks."""
    return W.pending_live_rows(_live(spark, root), pending_days(spark, root, as_of))


def weather_live_append(spark: SparkSession, root: str,
                        as_of: datetime.date = defaults.AS_OF,
                        history_path: str | None = None) -> DataFrame:
    """History plus the live days after each station's last stored day.

    Fails when a (station_id, day) repeats, and stores the result in the
    year-partitioned history table (refresh mode) at ``history_path``.
    """
    history = weather_history_build(spark, root)
    out = A.assert_unique(W.weather_live_append(history, _live(spark, root), as_of),
                          ["station_id", "day"])
    path = history_path or fresh_path(spark, "weather_history")
    write_history(out.drop("source"), path, mode="refresh")
    return out


def stack_batches(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows and converted live rows stacked by column name."""
    archive = W.merge_weather_feeds(_archive(spark, root)).withColumn("source", F.lit("archive"))
    live = W.live_weather_units(_live(spark, root))
    live = live.select("station_id", "day",
                       *[F.col(c).cast("double").alias(c) for c in W.MEASURES],
                       "observed_at", "received_at", F.lit("live").alias("source"))
    return W.stack_batches(archive, live).select(
        "station_id", "day", *W.MEASURES, "observed_at", "received_at", "source")


def history_table_write(spark: SparkSession, root: str,
                        as_of: datetime.date = defaults.AS_OF,
                        path: str | None = None, mode: str = "rebuild") -> DataFrame:
    """Stores the consolidated weather history partitioned by year and reads
    it back."""
    history = weather_history_build(spark, root)
    rows = W.weather_live_append(history, _live(spark, root), as_of).drop("source")
    path = path or fresh_path(spark, "weather_history")
    write_history(rows, path, mode=mode)
    return spark.read.parquet(path).select("station_id", "day", *W.MEASURES, "year")
