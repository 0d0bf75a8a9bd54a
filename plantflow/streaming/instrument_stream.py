"""Streaming daily tag statistics per plant.

Readings arrive as files in order of reception.  A reading counts only when
it is received before 00:00 of its read day + 3 (two days after the day
ends); later ones are dropped and counted as late.  Daily statistics are a
aggregate keyed by the read day (as a timestamp, the event time) with a
3-day watermark in append mode: a plant day is emitted once, after the
watermark has passed it, and never revised.  Because the stream arrives in reception order and
``read_at <= received_at``, every counted reading of a day arrives before the
watermark passes that day, so the result does not depend on how the stream
is cut into batches.  Repeated deliveries are dropped with watermarked
de-duplication on (reading_id, read day).

The aggregate and the late counts are written per batch id under the output
folder, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.operators.instruments import SENTINEL, normal_tag

READING_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("read_at", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

OUTPUT_COLUMNS = ("plant_id", "day", "tag", "n", "mean_value", "min_value", "max_value")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def on_time(read_at, received_at):
    """Whether a reading was received before 00:00 of its read day + 3."""
    close = F.to_timestamp_ntz(F.date_add(F.to_date(read_at), 3))
    return received_at < close


def run_instrument_stream(spark: SparkSession, source: str, plants: DataFrame, base: str,
                          checkpoint: str | None = None,
                          files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Process every reading file under ``source``; returns ``(daily, late)``.

    ``daily`` holds the emitted (closed) plant-day tag statistics plus the
    days still open at the end of the input (see :func:`open_days`);
    ``late`` is the number of late readings dropped per plant, without bad rows
    and with repeated deliveries counted once.
    """
    checkpoint = checkpoint or f"{base}/_checkpoint"
    known = plants.select("plant_id").distinct()
    stream = (spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source)
              .withColumn("tag", normal_tag(F.col("tag"))))
    clean = (stream.join(known, "plant_id", "left_semi")
             .filter(F.col("value").isNotNull() & (F.col("value") != F.lit(SENTINEL))
                     & (F.coalesce(F.col("quality"), F.lit("")) != "bad")))
    counted = (clean.withColumn("read_day", F.to_date("read_at").cast("timestamp"))
               .withWatermark("read_day", "3 days")
               .dropDuplicates(["reading_id", "read_day"])
               .filter(on_time(F.col("read_at"), F.col("received_at"))))
    daily = (counted.groupBy("plant_id", "tag", "read_day")
             .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value"),
                  F.min("value").alias("min_value"), F.max("value").alias("max_value"))
             .select("plant_id", F.to_date("read_day").alias("day"), "tag", "n",
                     "mean_value", "min_value", "max_value"))

    def write_daily(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/daily/batch={batch_id}")

    q1 = (daily.writeStream.outputMode("append").foreachBatch(write_daily)
          .option("checkpointLocation", f"{checkpoint}/daily")
          .trigger(availableNow=True).start())
    late = clean.filter(~on_time(F.col("read_at"), F.col("received_at")))

    def write_late(batch: DataFrame, batch_id: int) -> None:
        batch.select("plant_id", "reading_id").write.mode("overwrite").parquet(f"{base}/late/batch={batch_id}")

    q2 = (late.writeStream.foreachBatch(write_late)
          .option("checkpointLocation", f"{checkpoint}/late")
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    closed = _read(spark, f"{base}/daily")
    late_rows = _read(spark, f"{base}/late")
    if late_rows is not None:
        late_rows = late_rows.groupBy("plant_id").agg(F.count_distinct("reading_id").alias("late"))
    if closed is None:
        return open_days(spark, source, plants), late_rows
    closed = closed.select(*OUTPUT_COLUMNS)
    since = first_open_day(spark, source, closed)
    still_open = open_days(spark, source, plants, since)
    again = closed if since is None else closed.where(F.col("day") >= F.lit(since))
    keys = ["plant_id", "day", "tag"]
    return closed.unionByName(still_open.join(again.select(*keys), keys, "left_anti")), late_rows


def first_open_day(spark: SparkSession, source: str, closed: DataFrame) -> datetime.date | None:
    """First day that may have readings outside ``closed``; None if any may.

    That is the day after the last closed one.  A reading dated after its own
    reception closes days too early, so all days that were open then count as well.
    """
    last = closed.agg(F.date_add(F.max("day"), 1)).first()[0]
    early = (spark.read.schema(READING_SCHEMA).parquet(source).where("read_at > received_at")
             .agg(F.date_sub(F.to_date(F.min("received_at")), 3)).first()[0])
    return last if last is None or early is None else min(last, early)


def open_days(spark: SparkSession, source: str, plants: DataFrame, since: datetime.date | None = None) -> DataFrame:
    """Statistics of the days from ``since`` on, computed in batch from the files
    read so far with the stream's rules (clean, on time, each reading once).
    Closed days computed this way equal the emitted ones."""
    known = plants.select("plant_id").distinct()
    readings = spark.read.schema(READING_SCHEMA).parquet(source)
    if since is not None:
        readings = readings.where(F.col("read_at") >= F.lit(since).cast("timestamp_ntz"))
    rows = (readings.withColumn("tag", normal_tag(F.col("tag")))
            .join(known, "plant_id", "left_semi")
            .filter(F.col("value").isNotNull() & (F.col("value") != F.lit(SENTINEL))
                    & (F.coalesce(F.col("quality"), F.lit("")) != "bad"))
            .filter(on_time(F.col("read_at"), F.col("received_at")))
            .dropDuplicates(["reading_id"]))
    return (rows.groupBy("plant_id", F.to_date("read_at").alias("day"), "tag")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .select(*OUTPUT_COLUMNS))
