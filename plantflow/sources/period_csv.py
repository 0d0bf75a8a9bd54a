"""Period exports: one CSV folder per period and plant.

Each folder holds a header line (``day`` then the measures in table order), a
units line whose day field is empty, then one line per day in ascending
order; comma-separated ISO-8859-1 text with '.' decimals and empty fields for
NULL.  The rows of one (period, plant) are brought into one task by a
repartition on those keys (a plant's period holds at most one row per day)
and sorted inside it, so each folder is written as one ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("period", "plant_id")


def write_period_csv(df: DataFrame, units: dict[str, str], path: str) -> DataFrame:
    """Write ``df`` (period, plant_id, day, measures...) under ``path`` as
    ``period=<p>/plant_id=<id>/``; rerunning replaces only the folders
    written.  Returns (period, plant_id, n_days)."""
    spark = df.sparkSession
    measures = [c for c in df.columns if c not in (*KEYS, "day")]
    data = df.select(*KEYS, F.lit(1).alias("_part"),
                     F.date_format("day", "yyyy-MM-dd").alias("day"),
                     *[F.col(c).cast("string").alias(c) for c in measures])
    unit_row = (df.select(*KEYS).distinct()
                .select(*KEYS, F.lit(0).alias("_part"), F.lit("").alias("day"),
                        *[F.lit(units.get(c) or "").alias(c) for c in measures]))
    out = (unit_row.unionByName(data)
           .repartition(*KEYS)
           .sortWithinPartitions(*KEYS, "_part", "day")
           .drop("_part"))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (out.write.mode("overwrite").partitionBy(*KEYS)
         .option("header", True).option("encoding", "ISO-8859-1")
         .option("emptyValue", "").option("nullValue", "")
         .csv(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_days"))


def read_period_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read exported folders back: ``(rows, units)``.

    The line with an empty day field is the units line; the others are data,
    with day as ``yyyy-MM-dd`` and measures as doubles (NULL when empty or
    not a number).  Period and plant come from the folder names.
    """
    raw = (spark.read.option("header", True).option("encoding", "ISO-8859-1")
           .option("inferSchema", False).option("nullValue", "")
           .csv(path))
    measures = [c for c in raw.columns if c not in (*KEYS, "day")]
    units_line = F.col("day").isNull() | (F.col("day") == "")
    rows = (raw.filter(~units_line)
            .select(F.col("plant_id").cast("long").alias("plant_id"),
                    F.to_date("day", "yyyy-MM-dd").alias("day"),
                    F.col("period").cast("string").alias("period"),
                    *[F.col(c).try_cast("double").alias(c) for c in measures]))
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("unit"))
                      for c in measures])
    units = (raw.filter(units_line)
             .select(F.explode(pairs).alias("u"))
             .select("u.variable", "u.unit").distinct())
    return rows, units


def _csv_options(io):
    return io.option("header", True).option("encoding", "ISO-8859-1").option("emptyValue", "").option("nullValue", "")


def write_range_csv(df: DataFrame, units: DataFrame, path: str) -> None:
    """Write ``df`` (plant_id, day, measures...) as one CSV per plant,
    ``plant_id=<id>/`` under ``path``, in place of the files there.

    The second line holds the plant's own units, from ``units`` (plant_id,
    variable, unit); a measure without a unit has an empty field.
    """
    measures = [c for c in df.columns if c not in ("plant_id", "day")]
    # A plant has at most one unit per measure, so the map is as long as the table is wide.
    named = units.where("unit IS NOT NULL").groupBy("plant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "unit"))).alias("units"))
    lines = df.select("plant_id").distinct().join(named, "plant_id", "left").select(
        "plant_id", F.lit("").alias("day"), *[F.try_element_at("units", F.lit(c)).alias(c) for c in measures])
    data = df.select("plant_id", F.date_format("day", "yyyy-MM-dd").alias("day"), *[F.col(c).cast("string").alias(c) for c in measures])
    out = lines.unionByName(data).repartition("plant_id").sortWithinPartitions("plant_id", "day")
    _csv_options(out.write.mode("overwrite").partitionBy("plant_id")).csv(path)


def read_range_csv(spark: SparkSession, path: str, measures: list[str]) -> DataFrame:
    """Files of :func:`write_range_csv` as ``plant_id, day, variable, value, unit``,
    one row per plant, day and measure, empty values included."""
    schema = ", ".join(f"`{c}` string" for c in ("day", *measures))
    raw = _csv_options(spark.read.schema(f"{schema}, plant_id long")).csv(path)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("text")) for c in measures]))
    long = raw.select("plant_id", "day", pairs.alias("p")).select("plant_id", "day", "p.variable", "p.text")
    units = long.where("coalesce(day, '') = ''").select("plant_id", "variable", F.col("text").alias("unit"))
    return (long.where("coalesce(day, '') <> ''").join(units, ["plant_id", "variable"], "left")
            .select("plant_id", F.to_date("day", "yyyy-MM-dd").alias("day"), "variable",
                    F.col("text").try_cast("double").alias("value"), "unit"))
