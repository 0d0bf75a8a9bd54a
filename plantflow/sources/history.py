"""The consolidated weather history table, partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_history(rows: DataFrame, path: str, mode: str = "refresh") -> None:
    """Store ``rows`` (station_id, day, measures) partitioned by ``year``.

    ``rebuild`` replaces the whole table; ``refresh`` replaces only the years
    present in ``rows`` (dynamic partition overwrite) and keeps the others.
    Rows are dealt out by range of year and station before the write, so a year
    has few files and a large one is written by several tasks.
    """
    if mode not in ("rebuild", "refresh"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = rows.sparkSession
    out = rows.withColumn("year", F.year("day")).repartitionByRange("year", "station_id")
    overwrite = "static" if mode == "rebuild" else "dynamic"
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite)
    try:
        out.write.mode("overwrite").partitionBy("year").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
