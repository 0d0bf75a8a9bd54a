"""Monthly weather feed files: ``<year>/<month>/<feed>_<station>.csv``.

Each file is ``;``-separated ISO-8859-1 text with a header: year, month and
day numbers, then the feed's measures.  One CSV read per feed (Spark
splits the files over tasks); station and source file come from the file's
path (``_metadata.file_path``); measures that do not parse are NULL.  The
result has the columns of the ``weather_archive`` table.

Only the month folders are given to Spark as paths, since it looks up every
path by itself, with a task for each once there are many.  The column names come
from the header of one file, as all files of a feed have the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.operators.weather import FEEDS

ARCHIVE_COLUMNS = ("station_id", "feed", "source_file", "yr", "mon", "dy", "p24", "tmed",
                   "pres00", "pres07", "pres13", "pres18")


def read_weather_files(spark: SparkSession, root: str, feeds=tuple(FEEDS)) -> DataFrame:
    """Archive lines of every feed file under ``root``."""
    out = None
    for feed in feeds:
        months, files = f"{root.rstrip('/')}/*/*", f"{feed.lower()}_*.csv"
        header = spark.read.option("pathGlobFilter", files).text(months).filter("trim(value) <> ''").first()
        if header is None:
            raise FileNotFoundError(f"no {files} in {months}")
        names = [name.strip('"') for name in header["value"].split(";")]
        raw = (spark.read.option("header", True).option("sep", ";")
               .option("encoding", "ISO-8859-1").option("pathGlobFilter", files)
               .schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
               .csv(months)
               .select("*", F.col("_metadata.file_path").alias("path")))
        measures = {src for src, _ in FEEDS[feed]}
        source = F.regexp_extract("path", r"([0-9]{4}/[^/]+/[^/]+\.csv)$", 1)
        station = F.regexp_extract("path", r"_([0-9]+)\.csv$", 1).cast("long")
        cols = [station.alias("station_id"), F.lit(feed).alias("feed"), source.alias("source_file"),
                *[F.col(c).try_cast("int").alias(c) for c in ("yr", "mon", "dy")]]
        for m in ("p24", "tmed", "pres00", "pres07", "pres13", "pres18"):
            value = F.col(m).try_cast("double") if m in measures else F.lit(None).cast("double")
            cols.append(value.alias(m))
        part = raw.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out.select(*ARCHIVE_COLUMNS)
