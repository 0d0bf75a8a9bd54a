"""Restartable streaming form of the live weather append.

Files of live observations are read with ``readStream``; each micro-batch
(``foreachBatch``):

1. lands its raw rows under ``landing/batch=<id>`` (overwritten on replay, so
   a batch re-run after a failure lands the same rows once);
2. orders its rows by arrival (received_at, observed_at, station_id) and
   appends a complete row of day d when d is before ``as_of`` and later than
   every day already stored for its station, that is the station's last day
   after the earlier batches and every valid day that arrived before it (a
   running maximum over the batch, per station);
3. stores the appended rows under ``appended/batch=<id>`` and rewrites the
   years they touch in the year-partitioned history table;
4. stores the new last day of the stations under ``last_days/batch=<id>``, so
   no batch reads more of the history than the years it changes.

Progress lives in the query's checkpoint, and every write is keyed by the
batch id, so stopping and restarting neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.operators import weather as W
from plantflow.sources.history import write_history
from plantflow.sources.tables import materialize

LIVE_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("rain_cm", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("pres00_kpa", T.DoubleType()),
    T.StructField("pres07_kpa", T.DoubleType()),
    T.StructField("pres13_kpa", T.DoubleType()),
    T.StructField("pres18_kpa", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def sequential_appends(batch: DataFrame, marks: DataFrame, as_of: datetime.date) -> DataFrame:
    """Rows of ``batch`` appended in arrival order after each station's mark
    (``marks``: station_id, last_day)."""
    conv = W.live_weather_units(batch)
    complete = F.lit(True)
    for m in W.MEASURES:
        complete = complete & F.col(m).isNotNull()
    valid = complete & (F.col("day") < F.lit(as_of))
    order = Window.partitionBy("station_id").orderBy("received_at", "observed_at").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = F.max(F.when(valid, F.col("day"))).over(order)
    running = F.greatest(F.col("last_day"), seen)
    return (conv.join(marks, "station_id", "left")
            .withColumn("ok", valid & (running.isNull() | (F.col("day") > running)))
            .filter("ok")
            .select("station_id", "day", *[F.col(m).cast("double").alias(m) for m in W.MEASURES]))


def run_weather_stream(spark: SparkSession, source: str, history: DataFrame, base: str,
                       as_of: datetime.date, checkpoint: str | None = None,
                       files_per_batch: int = 1) -> DataFrame:
    """Apply every live file under ``source`` to the history; returns the
    final table (history plus appended rows, with ``source``).

    ``history``: the archive history (station_id, day, measures).  Output
    tables live under ``base``: ``landing``, ``appended`` and ``history``.
    """
    history = materialize(history)
    checkpoint = checkpoint or f"{base}/_checkpoint"
    if _read(spark, f"{base}/history") is None:
        # Batches replace only the years they touch, so the others must be there.
        write_history(history, f"{base}/history", mode="rebuild")
    if _read(spark, f"{base}/last_days") is None:
        history.groupBy("station_id").agg(F.max("day").alias("last_day")).write.parquet(f"{base}/last_days/batch=-1")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/landing/batch={batch_id}")
        # Days only move on, so the largest of the earlier batches' days is the last one.
        marks = (spark.read.parquet(f"{base}/last_days").filter(F.col("batch") < batch_id)
                 .groupBy("station_id").agg(F.max("last_day").alias("last_day")))
        new = materialize(sequential_appends(batch, marks, as_of))
        new.write.mode("overwrite").parquet(f"{base}/appended/batch={batch_id}")
        years = [r.y for r in new.select(F.year("day").alias("y")).distinct().collect()]
        if years:
            # A replayed batch finds its own rows in the table already.
            stored = spark.read.parquet(f"{base}/history").filter(F.col("year").isin(years)).select(*new.columns)
            write_history(materialize(stored.unionByName(new).dropDuplicates(["station_id", "day"])), f"{base}/history", mode="refresh")
        # Last, so that a batch counts as done only with everything written.
        (new.groupBy("station_id").agg(F.max("day").alias("last_day"))
         .write.mode("overwrite").parquet(f"{base}/last_days/batch={batch_id}"))

    query = (spark.readStream.schema(LIVE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    old = history.select("station_id", "day", *W.MEASURES, F.lit("archive").alias("source"))
    added = _read(spark, f"{base}/appended")
    if added is None:
        return old
    return old.unionByName(added.select("station_id", "day", *W.MEASURES,
                                        F.lit("live").alias("source")))
