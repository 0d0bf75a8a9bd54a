"""Instrument feed: cleaning, quarantine, daily tag statistics and bin edges.

Readings arrive as messages; about one in a hundred is delivered twice with an
identical row.  Duplicates are collapsed with aggregates keyed by
``reading_id`` (partially combined on the map side), so a message repeated
many times never travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.parsing import strip_blanks
from plantflow.sources.tables import materialize

# Logger value meaning "no reading".
SENTINEL = -9999.0

# Order in which a rejected row's reason is decided.
REASONS = ("duplicate", "unknown_plant", "null_value", "sentinel", "bad_quality")

READING_COLUMNS = ("reading_id", "plant_id", "tag", "read_at", "value", "unit", "quality",
                   "received_at")


def normal_tag(c: Column) -> Column:
    """Tag without surrounding white space, lower-cased."""
    return F.lower(strip_blanks(c))


def first_copies(readings: DataFrame) -> DataFrame:
    """One row per reading_id (copies are identical) with ``copies``."""
    cols = [c for c in READING_COLUMNS if c != "reading_id"]
    return (readings.groupBy("reading_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 *[F.first(c, ignorenulls=False).alias(c) for c in cols]))


def _known(readings: DataFrame, plants: DataFrame) -> DataFrame:
    ids = plants.select("plant_id").distinct().withColumn("known", F.lit(True))
    return readings.join(ids, "plant_id", "left")


def _reason(known: Column) -> Column:
    return (F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_plant"))
            .when(F.col("value").isNull(), F.lit("null_value"))
            .when(F.col("value") == F.lit(SENTINEL), F.lit("sentinel"))
            .when(F.col("quality") == "bad", F.lit("bad_quality")))


def clean_readings(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per clean reading_id: known plant, a value that is not the
    sentinel, quality not ``bad``; tag normalised and ``day`` added."""
    once = _known(first_copies(readings), plants)
    return (once.filter(_reason(F.col("known")).isNull())
            .select("reading_id", "plant_id", normal_tag(F.col("tag")).alias("tag"),
                    F.to_date("read_at").alias("day"), "read_at", "value", "unit",
                    "quality", "received_at"))


def quarantine_counts(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Rejected rows per (plant_id, tag, reason): every copy beyond the first
    is a ``duplicate``; the first copy gets its first failing check."""
    once = _known(first_copies(readings), plants).withColumn("tag", normal_tag(F.col("tag")))
    dup = (once.filter(F.col("copies") > 1)
           .select("plant_id", "tag", F.lit("duplicate").alias("reason"),
                   (F.col("copies") - 1).alias("k")))
    bad = (once.withColumn("reason", _reason(F.col("known")))
           .filter(F.col("reason").isNotNull())
           .select("plant_id", "tag", "reason", F.lit(1).cast("long").alias("k")))
    return (dup.unionByName(bad).groupBy("plant_id", "tag", "reason")
            .agg(F.sum("k").alias("n")))


def rejected_rows(readings: DataFrame, plants: DataFrame,
                  seen: DataFrame | None = None) -> DataFrame:
    """Every rejected input row with its reason, for the quarantine table.

    ``seen`` holds each ``reading_id`` that an earlier delivery brought, once;
    all copies of those are duplicates.
    """
    once = _known(first_copies(readings), plants).withColumn("reason", _reason(F.col("known")))
    if seen is None:
        once = once.withColumn("again", F.lit(0))
    else:
        once = (once.join(seen.select("reading_id", F.lit(1).alias("seen")), "reading_id", "left")
                .withColumn("again", F.coalesce("seen", F.lit(0))))
    first = once.filter("reason IS NOT NULL AND again = 0").select(*READING_COLUMNS, "reason")
    extra = (once.filter(F.col("copies") + F.col("again") > 1)
             .select(*READING_COLUMNS,
                     F.explode(F.array_repeat(F.lit("duplicate"),
                                              (F.col("copies") + F.col("again") - 1).cast("int")))
                     .alias("reason")))
    return first.unionByName(extra)


def daily_values(clean: DataFrame) -> DataFrame:
    """Per (plant_id, day, tag): count, mean, min, max, first and last value
    by read time (ties by reading_id)."""
    return (clean.groupBy("plant_id", "day", "tag")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.min_by("value", F.struct("read_at", "reading_id")).alias("first_value"),
                 F.max_by("value", F.struct("read_at", "reading_id")).alias("last_value")))


def first_non_null_daily(readings: DataFrame) -> DataFrame:
    """Per plant, day and tag: the earliest non-null value (ties by
    reading_id); NULL when every reading of the day is NULL."""
    order = F.when(F.col("value").isNotNull(), F.struct("read_at", "reading_id"))
    return (readings.groupBy("plant_id", F.to_date("read_at").alias("day"),
                             normal_tag(F.col("tag")).alias("tag"))
            .agg(F.min_by("value", order).alias("first_value")))


def label_domain(readings: DataFrame) -> DataFrame:
    """Sorted distinct normalised tags per plant and their number."""
    return (readings.groupBy("plant_id")
            .agg(F.array_sort(F.collect_set(normal_tag(F.col("tag")))).alias("tags"))
            .withColumn("n_tags", F.size("tags")))


def filter_members(readings: DataFrame, tags: list[str]) -> DataFrame:
    """Readings whose normalised tag is one of ``tags`` (also normalised)."""
    wanted = sorted({t.strip().lower() for t in tags})
    return readings.filter(normal_tag(F.col("tag")).isin(*wanted))


def equal_frequency_edges(clean: DataFrame, bins: int = 5,
                          by=("plant_id", "tag")) -> DataFrame:
    """Exact equal-frequency edges per (plant_id, tag).

    Edge q is the smallest value with at least q*n/bins values at or below
    it.  Values are counted per distinct value (map-side combined), then
    range-partitioned on (group, value), so a tag holding a large share of
    the readings is spread over many partitions in value order.  A running
    count inside each partition plus the counts of the group's earlier
    partitions (a prefix sum over a table of one row per group and
    partition) gives every distinct value its exact rank.
    """
    keys = list(by)
    per_value = clean.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    ranged = materialize(per_value.repartitionByRange(*keys, "value")
                         .withColumn("pid", F.spark_partition_id()))
    parts = ranged.groupBy(*keys, "pid").agg(F.sum("c").alias("pc"))
    earlier = Window.partitionBy(*keys).orderBy("pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, "pid",
                           F.coalesce(F.sum("pc").over(earlier), F.lit(0)).alias("offset"),
                           F.sum("pc").over(Window.partitionBy(*keys)).alias("n"))
    upto = Window.partitionBy(*keys, "pid").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.join(offsets, [*keys, "pid"])
              .withColumn("cum", F.col("offset") + F.sum("c").over(upto)))
    edges = []
    for q in range(1, bins):
        k = F.floor((F.col("n") * q + (bins - 1)) / bins)
        edges.append(F.min(F.when(F.col("cum") >= k, F.col("value"))).alias(f"e{q}"))
    return (ranked.groupBy(*keys).agg(F.first("n").alias("n"), *edges)
            .select(*keys, "n", F.array(*[f"e{q}" for q in range(1, bins)]).alias("edges")))


def equal_frequency_edges_approx(clean: DataFrame, bins: int = 5,
                                 rank_error: float = 0.01) -> DataFrame:
    """Approximate equal-frequency edges from a quantile sketch per group.

    ``percentile_approx`` returns input values whose rank lies within
    ``n / accuracy`` of the asked rank; the accuracy is set from
    ``rank_error`` (with a margin), and one pass combines sketches across
    partitions, so a hot group costs a fixed-size sketch, not a sort.
    """
    accuracy = int(round(4.0 / rank_error))
    probs = [q / bins for q in range(1, bins)]
    return (clean.groupBy("plant_id", "tag")
            .agg(F.count("value").alias("n"),
                 F.percentile_approx("value", probs, accuracy).alias("edges")))
