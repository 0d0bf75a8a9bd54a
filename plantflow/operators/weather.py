"""Weather archive and live feed: day building, feed merge, unit conversion,
incremental append of live days after each station's last stored day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.measures import truncate_scaled
from plantflow.functions.parsing import day_from_parts

# Archive feeds and the measures each one fills, in archive units
# (mm, tenths of degC, tenths of hPa).
FEEDS = {
    "P24": (("p24", "precip_mm"),),
    "TMED": (("tmed", "temp_tenths"),),
    "PRES": (("pres00", "pres00"), ("pres07", "pres07"), ("pres13", "pres13"),
             ("pres18", "pres18")),
}

MEASURES = ("precip_mm", "temp_tenths", "pres00", "pres07", "pres13", "pres18")

# Live measure, archive measure and the factor between their units:
# cm -> mm, degC -> tenths of degC, kPa -> tenths of hPa.
LIVE_UNITS = (
    ("rain_cm", "precip_mm", 10.0),
    ("temp_c", "temp_tenths", 10.0),
    ("pres00_kpa", "pres00", 100.0),
    ("pres07_kpa", "pres07", 100.0),
    ("pres13_kpa", "pres13", 100.0),
    ("pres18_kpa", "pres18", 100.0),
)

LIVE_MEASURES = tuple(src for src, _, _ in LIVE_UNITS)


def archive_days(archive: DataFrame) -> DataFrame:
    """Archive lines with ``day`` built from yr, mon, dy (NULL when impossible)."""
    return archive.withColumn("day", day_from_parts(F.col("yr"), F.col("mon"), F.col("dy")))


def merge_weather_feeds(archive: DataFrame) -> DataFrame:
    """Inner join of the three feeds on (station_id, day), as the archive
    loader always did: no uniqueness check, so repeated days multiply."""
    valid = archive_days(archive).filter(F.col("day").isNotNull())
    out = None
    for feed, cols in FEEDS.items():
        part = valid.filter(F.col("feed") == feed).select(
            "station_id", "day", *[F.col(src).alias(dst) for src, dst in cols])
        out = part if out is None else out.join(part, ["station_id", "day"], "inner")
    return out.select("station_id", "day", *MEASURES)


def weather_history_build(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (station_id, day) holding all three feeds, and the rejects.

    Returns ``(history, rejects)``.  Rejects are lines with impossible dates
    (reason ``invalid_date``) and all lines of a station day that a feed holds
    more than once (reason ``ambiguous``).  The three feeds are combined in a
    single aggregate on (station_id, day) instead of a three-way join.
    """
    lines = archive_days(archive)
    valid = lines.filter(F.col("day").isNotNull())
    aggs = []
    for feed, cols in FEEDS.items():
        is_feed = F.col("feed") == feed
        aggs.append(F.count_if(is_feed).alias(f"n_{feed}"))
        for src, dst in cols:
            aggs.append(F.max(F.when(is_feed, F.col(src))).alias(dst))
    per_day = valid.groupBy("station_id", "day").agg(*aggs)
    complete = F.lit(True)
    for feed in FEEDS:
        complete = complete & (F.col(f"n_{feed}") == 1)
    history = per_day.filter(complete).select("station_id", "day", *MEASURES)

    invalid = (lines.filter(F.col("day").isNull())
               .select("station_id", "feed", "source_file", "yr", "mon", "dy",
                       F.lit("invalid_date").alias("reason")))
    counts = valid.groupBy("station_id", "feed", "day").agg(F.count(F.lit(1)).alias("n"))
    ambiguous = (valid.join(counts.filter("n > 1"), ["station_id", "feed", "day"], "left_semi")
                 .select("station_id", "feed", "source_file", "yr", "mon", "dy",
                         F.lit("ambiguous").alias("reason")))
    return history, invalid.unionByName(ambiguous)


def drop_incomplete(live: DataFrame) -> DataFrame:
    """Live observations with every measure present."""
    cond = F.lit(True)
    for c in LIVE_MEASURES:
        cond = cond & F.col(c).isNotNull()
    return live.filter(cond)


def live_weather_units(live: DataFrame) -> DataFrame:
    """Live rows in archive units, truncated toward zero to integers."""
    return live.select(
        "station_id", "observed_at",
        F.to_date("observed_at").alias("day"),
        *[truncate_scaled(F.col(src), k).alias(dst) for src, dst, k in LIVE_UNITS],
        "received_at")


def last_stored_day(history: DataFrame) -> DataFrame:
    """Latest stored day per station."""
    return history.groupBy("station_id").agg(F.max("day").alias("last_day"))


def weather_live_append(history: DataFrame, live: DataFrame,
                        as_of: datetime.date) -> DataFrame:
    """History plus complete live days after each station's last stored day
    and before ``as_of``; ``source`` tells archive from live rows.

    Stored rows are never changed.  Of several complete rows for one new day,
    the one received first counts (ties: earliest observation, then smallest
    values).  Days at or before the last stored day are ignored.
    """
    cand = live_weather_units(drop_incomplete(live))
    marks = last_stored_day(history)
    pref = F.struct("received_at", "observed_at", *MEASURES)
    new = (cand.join(marks, "station_id", "left")
           .filter((F.col("last_day").isNull() | (F.col("day") > F.col("last_day")))
                   & (F.col("day") < F.lit(as_of)))
           .groupBy("station_id", "day")
           .agg(F.min_by(F.struct(*MEASURES), pref).alias("m"))
           .select("station_id", "day", *[F.col(f"m.{c}").cast("double").alias(c)
                                          for c in MEASURES],
                   F.lit("live").alias("source")))
    old = history.select("station_id", "day", *[F.col(c).cast("double") for c in MEASURES],
                         F.lit("archive").alias("source"))
    return old.unionByName(new)


def stack_batches(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns a frame lacks are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def pending_days(history: DataFrame, live: DataFrame, stations: DataFrame,
                 as_of: datetime.date) -> DataFrame:
    """Days each station still lacks: from the day after its last stored day
    (or its first live day when it has no history) to ``as_of - 1``."""
    marks = last_stored_day(history)
    first_live = live.groupBy("station_id").agg(F.min(F.to_date("observed_at")).alias("first_live"))
    yesterday = F.date_sub(F.lit(as_of), 1)
    start = F.coalesce(F.date_add(F.col("last_day"), 1), F.col("first_live"))
    return (stations.select("station_id").distinct()
            .join(marks, "station_id", "left")
            .join(first_live, "station_id", "left")
            .withColumn("start", start)
            .filter(F.col("start").isNotNull() & (F.col("start") <= yesterday))
            .select("station_id", F.explode(F.sequence(F.col("start"), yesterday)).alias("day")))


def pending_live_rows(live: DataFrame, pending: DataFrame) -> DataFrame:
    """Live rows (repeats and incomplete rows kept) dated on a pending day."""
    return (live.withColumn("day", F.to_date("observed_at"))
            .join(pending, ["station_id", "day"], "left_semi")
            .select("station_id", "observed_at", "day", *LIVE_MEASURES, "received_at"))
