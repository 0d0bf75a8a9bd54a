"""Water-quality profile operators: limits, normalisation, regime labels,
cluster profiles and weights, monthly counts and their forecast, outliers,
value ranges (bins) and the presentation forms of a profile.

Long inputs are ``(plant_id, day, variable, value)``.  Per-plant statistics
are computed with aggregates (map-side combined) and joined back rather than
with unbounded windows, so a plant holding much of the data is never gathered
into a single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.functions.measures import round_half_even
from plantflow.runtime import ship_package

# Class labels of the water-quality regimes, in order.
CLUSTERS = ("cluster_0", "cluster_1", "cluster_2", "cluster_3")


def set_variables(limits: DataFrame, variable_set: str) -> list[tuple[str, float, str]]:
    """(variable, limit_value, unit) of a variable set, from the limits table.

    The limits table is fixed configuration (two sets of five rows).
    """
    rows = (limits.filter(F.col("variable_set") == variable_set)
            .select("variable", "limit_value", "unit").distinct().collect())
    return sorted((r["variable"], r["limit_value"], r["unit"]) for r in rows)


def to_long(df: DataFrame, variables: list[str], keys=("plant_id", "day"),
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``variables`` of a wide table to (keys, variable, value)."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               (F.col(v) if v in df.columns else F.lit(None))
                               .cast("double").alias("value")) for v in variables])
    return (df.select(*keys, *extra, F.explode(pairs).alias("kv"))
            .select(*keys, *extra, "kv.variable", "kv.value"))


def attach_limits(df: DataFrame, limits: DataFrame, variable_set: str) -> DataFrame:
    """Long form of the set's indicators per row, each with its limit and unit."""
    chosen = limits.filter(F.col("variable_set") == variable_set)
    names = [v for v, _, _ in set_variables(limits, variable_set)]
    long = to_long(df, names)
    return (long.join(chosen.select("variable", "limit_value", "unit"), "variable")
            .select("plant_id", "day", "variable", "value", "limit_value", "unit"))


def month_extent(df: DataFrame, by=("plant_id",)) -> DataFrame:
    """Distinct months with rows, and the first and last month padded by one."""
    month = F.trunc("day", "month")
    return (df.groupBy(*by)
            .agg(F.count_distinct(month).alias("n_months"),
                 F.add_months(F.trunc(F.min("day"), "month"), -1).alias("start_month"),
                 F.add_months(F.trunc(F.max("day"), "month"), 1).alias("end_month")))


def threshold_label(c: Column, cuts: tuple[float, float, float]) -> Column:
    """``cluster_0`` below the first cut, ... ``cluster_3`` from the last one;
    NULL for NULL."""
    a, b, d = cuts
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c < a, F.lit("cluster_0")).when(c < b, F.lit("cluster_1"))
            .when(c < d, F.lit("cluster_2")).otherwise(F.lit("cluster_3")))


# Fixed label expressions used where a fitted model is not the subject:
# effluent COD sets the regime, effluent BOD5 stands in for a prediction.
REGIME_BY_COD = ("eff_cod_conc", (45.0, 55.0, 65.0))
PREDICTED_BY_BOD = ("eff_bod5_conc", (10.0, 14.0, 18.0))


def regime_label(df: DataFrame) -> Column:
    col, cuts = REGIME_BY_COD
    return threshold_label(F.col(col), cuts)


def labelled(df: DataFrame) -> DataFrame:
    """Rows with the COD regime label in ``cluster``; unlabelled rows dropped."""
    return df.withColumn("cluster", regime_label(df)).filter(F.col("cluster").isNotNull())


def normalize(long: DataFrame, limits: DataFrame, variable_set: str,
              method: str = "limit", by=("plant_id",)) -> DataFrame:
    """Adds ``normalized``: value / limit, or the per-plant z-score.

    The z-score uses the mean and sample deviation of the plant's non-null
    values of the variable; NULL with fewer than two values or no spread.
    """
    if method == "limit":
        lim = (limits.filter(F.col("variable_set") == variable_set)
                    .select("variable", "limit_value"))
        return (long.join(lim, "variable")
                .withColumn("normalized", F.try_divide(F.col("value"), F.col("limit_value")))
                .drop("limit_value"))
    if method == "zscore":
        stats = (long.groupBy(*by, "variable")
                 .agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"),
                      F.count("value").alias("n")))
        z = F.when((F.col("n") >= 2) & (F.col("sd") != 0),
                   (F.col("value") - F.col("mu")) / F.col("sd"))
        return (long.join(stats, [*by, "variable"], "left")
                .withColumn("normalized", z).drop("mu", "sd", "n"))
    raise ValueError(f"unknown method {method!r}")


def cluster_profile(rows: DataFrame, limits: DataFrame, variable_set: str) -> DataFrame:
    """Mean of each indicator per plant and cluster, raw and over its limit.

    ``rows`` carry ``cluster``; clusters without rows are absent and an
    indicator without values gives NULLs.
    """
    variables = set_variables(limits, variable_set)
    long = to_long(rows, [v for v, _, _ in variables], keys=("plant_id", "day"),
                   extra=("cluster",))
    lim = (limits.filter(F.col("variable_set") == variable_set)
                .select("variable", "limit_value"))
    return (long.join(lim, "variable")
            .groupBy("plant_id", "cluster", F.col("variable").alias("indicator"))
            .agg(F.avg(F.col("value") / F.col("limit_value")).alias("value"),
                 F.avg("value").alias("raw")))


def indicator_weights(rows: DataFrame, limits: DataFrame, variable_set: str) -> DataFrame:
    """Between-cluster share of each indicator's total sum of squares.

    Computed from per-cluster count, mean and population variance, so the
    rows are aggregated once; NULL when the total is 0 or there are no values.
    """
    variables = [v for v, _, _ in set_variables(limits, variable_set)]
    long = to_long(rows, variables, extra=("cluster",))
    per_cluster = (long.groupBy("plant_id", "variable", "cluster")
                   .agg(F.count("value").alias("n"), F.avg("value").alias("m"),
                        F.var_pop("value").alias("v")))
    overall = (per_cluster.groupBy("plant_id", "variable")
               .agg(F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum("n")).alias("mu")))
    parts = per_cluster.join(overall, ["plant_id", "variable"])
    totals = (parts.groupBy("plant_id", "variable")
              .agg(F.sum(F.col("n") * (F.col("m") - F.col("mu")) ** 2).alias("between"),
                   F.sum(F.col("n") * F.col("v")).alias("within")))
    total = F.col("between") + F.col("within")
    return totals.select("plant_id", F.col("variable").alias("indicator"),
                         F.when(total > 0, F.col("between") / total).alias("weight"))


def monthly_cluster_days(rows: DataFrame) -> DataFrame:
    """Labelled days per plant, month and cluster, zero-filled from the
    plant's first to its last labelled month over all four clusters."""
    month = F.trunc("day", "month")
    counts = (rows.groupBy("plant_id", month.alias("month"), "cluster")
              .agg(F.count(F.lit(1)).alias("n_days")))
    span = rows.groupBy("plant_id").agg(F.min(month).alias("first"), F.max(month).alias("last"))
    grid = (span.select("plant_id",
                        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
                        .alias("month"))
            .select("plant_id", "month",
                    F.explode(F.array(*[F.lit(c) for c in CLUSTERS])).alias("cluster")))
    return (grid.join(counts, ["plant_id", "month", "cluster"], "left")
            .select("plant_id", "month", "cluster",
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days")))


def forecast_clusters(monthly: DataFrame, horizon: int) -> DataFrame:
    """Least-squares line of n_days on the month index, extended ``horizon``
    months past the plant's last month and clamped to [0, days in month]."""
    first = monthly.groupBy("plant_id").agg(F.min("month").alias("first_month"),
                                            F.max("month").alias("last_month"))
    t = F.months_between("month", "first_month").cast("int")
    fit = (monthly.join(first, "plant_id")
           .withColumn("t", t.cast("double"))
           .groupBy("plant_id", "cluster", "first_month", "last_month")
           .agg(F.regr_slope("n_days", "t").alias("slope"),
                F.regr_intercept("n_days", "t").alias("intercept"),
                F.avg("n_days").alias("mean_days")))
    slope = F.coalesce("slope", F.lit(0.0))
    intercept = F.coalesce("intercept", F.col("mean_days"))
    last_t = F.months_between("last_month", "first_month").cast("int")
    ahead = fit.select("plant_id", "cluster", "first_month", slope.alias("b"),
                       intercept.alias("a"),
                       F.explode(F.sequence(last_t + 1, last_t + F.lit(horizon))).alias("t"))
    month = F.add_months("first_month", F.col("t"))
    raw = F.col("a") + F.col("b") * F.col("t")
    cap = F.dayofmonth(F.last_day(month)).cast("double")
    return ahead.select("plant_id", "cluster", month.alias("month"),
                        F.least(F.greatest(raw, F.lit(0.0)), cap).alias("predicted"))


def outlier_scores(rows: DataFrame, limits: DataFrame, variable_set: str) -> DataFrame:
    """Distance of each day's normalised vector to its cluster's mean, and
    that distance over the cluster's largest one (0 when that is 0)."""
    variables = set_variables(limits, variable_set)
    norm = [(F.col(v) / F.lit(lim)).alias(f"n_{v}") for v, lim, _ in variables]
    complete = rows.select("plant_id", "day", "cluster", *norm).na.drop(
        subset=[f"n_{v}" for v, _, _ in variables])
    means = complete.groupBy("plant_id", "cluster").agg(
        *[F.avg(f"n_{v}").alias(f"m_{v}") for v, _, _ in variables])
    sq = None
    for v, _, _ in variables:
        term = (F.col(f"n_{v}") - F.col(f"m_{v}")) ** 2
        sq = term if sq is None else sq + term
    dist = (complete.join(means, ["plant_id", "cluster"])
            .select("plant_id", "day", "cluster", F.sqrt(sq).alias("distance")))
    far = dist.groupBy("plant_id", "cluster").agg(F.max("distance").alias("far"))
    return (dist.join(far, ["plant_id", "cluster"])
            .select("plant_id", "day", "cluster", "distance",
                    F.when(F.col("far") > 0, F.col("distance") / F.col("far"))
                    .otherwise(F.lit(0.0)).alias("score")))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _range_labels(lo, hi, bins):
    """Labels ``rangeN [a - c]`` of every bin of each (lo, hi) pair; bounds are
    printed with two decimals of their exact binary value."""
    out = []
    for a, b, n in zip(lo, hi, bins):
        n = int(n)
        w = (b - a) / n
        out.append([f"range{k} [{a + (k - 1) * w:.2f} - {a + k * w:.2f}]"
                    for k in range(1, n + 1)])
    return pd.Series(out)


def bin_edges(long: DataFrame, bins: int, by=("plant_id", "variable")) -> DataFrame:
    """Per group: lo, hi, width and the label of each of ``bins`` equal-width
    ranges.  One row per group with at least one value."""
    ship_package(long.sparkSession)
    stats = (long.groupBy(*by)
             .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
             .filter(F.col("lo").isNotNull()))
    return (stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
            .withColumn("labels", _range_labels(F.col("lo"), F.col("hi"), F.lit(bins))))


def bin_of(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """Left-closed equal-width bin number; the maximum falls in the last bin
    and a constant variable puts everything in bin 1."""
    raw = F.floor((value - lo) / width) + 1
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(width == 0, F.lit(1))
            .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")))


def discretize(long: DataFrame, bins: int, by=("plant_id", "variable"), edges: DataFrame | None = None) -> DataFrame:
    """Adds ``bin`` and ``label``: equal-width ranges per plant and variable,
    or the given ``edges`` of :func:`bin_edges`."""
    edges = bin_edges(long, bins, by) if edges is None else edges
    joined = long.join(edges, list(by), "left")
    b = bin_of(F.col("value"), F.col("lo"), F.col("width"), bins)
    return (joined.withColumn("bin", b)
            .withColumn("label", F.when(F.col("bin").isNotNull(),
                                        F.element_at(F.col("labels"), F.col("bin"))))
            .drop("lo", "hi", "width", "labels"))


def range_numbers(rows: DataFrame, variables: list[str], bins: int) -> DataFrame:
    """Adds ``ranges``: per row, the number of the plant's equal-width range of each
    of ``variables``, in their order.  Equals ``bin`` of :func:`discretize`, but
    the rows stay wide."""
    values = [F.col(v).cast("double") for v in variables]
    ends = rows.groupBy("plant_id").agg(F.array(*[F.min(v) for v in values]).alias("lowest"),
                                        F.array(*[F.max(v) for v in values]).alias("highest"))

    def number(value, i):
        lo, hi = F.get("lowest", i), F.get("highest", i)
        return bin_of(value, lo, (hi - lo) / F.lit(float(bins)), bins)

    return (rows.join(ends, "plant_id")
            .withColumn("ranges", F.transform(F.array(*values), number)).drop("lowest", "highest"))


def range_table(long: DataFrame, bins: int, by=("plant_id", "variable")) -> DataFrame:
    """Per group, the labels of all bins in order joined by ``, ``."""
    return bin_edges(long, bins, by).select(*by, F.array_join("labels", ", ").alias("values"))


def explode_ranges(ranges: DataFrame) -> DataFrame:
    """One row per bin label of each joined list, with its 1-based position."""
    return (ranges.select("plant_id", "variable",
                          F.posexplode(F.split(F.col("values"), ", ")).alias("pos", "bin"))
            .select("plant_id", "variable", (F.col("pos") + 1).alias("bin_ord"), "bin"))


def mode_anomalies(rows: DataFrame, limits: DataFrame, variable_set: str,
                   bins: int) -> DataFrame:
    """Per labelled day and indicator: its bin, the cluster's most common bin
    (ties to the lowest) and whether the day departs from it."""
    variables = [v for v, _, _ in set_variables(limits, variable_set)]
    long = to_long(rows, variables, extra=("cluster",)).withColumnRenamed("variable", "indicator")
    binned = discretize(long, bins, by=("plant_id", "indicator"))
    counts = (binned.filter(F.col("bin").isNotNull())
              .groupBy("plant_id", "cluster", "indicator", "bin").count())
    modes = (counts.groupBy("plant_id", "cluster", "indicator")
             .agg(F.min_by("bin", F.struct(-F.col("count"), F.col("bin"))).alias("mode_bin")))
    return (binned.join(modes, ["plant_id", "cluster", "indicator"], "left")
            .select("plant_id", "day", "indicator", "cluster", "value", "bin", "mode_bin",
                    F.when(F.col("bin").isNotNull(), F.col("bin") != F.col("mode_bin"))
                    .alias("anomaly")))


def indicator_shares(profile: DataFrame) -> DataFrame:
    """Two-level shares of a normalised profile.

    Indicators with a positive total (negative values count) and their share
    of the kept totals; within each, clusters with a positive value and their
    share; both ranked in descending order, ties by name.
    """
    totals = (profile.groupBy("plant_id", "indicator")
              .agg(F.sum("value").alias("total"))
              .filter(F.col("total") > 0))
    plant_total = totals.groupBy("plant_id").agg(F.sum("total").alias("all"))
    rank_ind = F.row_number().over(
        Window.partitionBy("plant_id").orderBy(F.desc("total"), F.asc("indicator")))
    ind = (totals.join(plant_total, "plant_id")
           .select("plant_id", "indicator", (F.col("total") / F.col("all")).alias("indicator_share"),
                   rank_ind.alias("indicator_rank")))
    pos = profile.filter(F.col("value") > 0)
    ind_pos = pos.groupBy("plant_id", "indicator").agg(F.sum("value").alias("pos_total"))
    rank_cl = F.row_number().over(
        Window.partitionBy("plant_id", "indicator").orderBy(F.desc("value"), F.asc("cluster")))
    cl = (pos.join(ind_pos, ["plant_id", "indicator"])
          .select("plant_id", "indicator", "cluster",
                  (F.col("value") / F.col("pos_total")).alias("cluster_share"),
                  rank_cl.alias("cluster_rank")))
    return (ind.join(cl, ["plant_id", "indicator"])
            .select("plant_id", "indicator", "cluster", "indicator_share", "indicator_rank",
                    "cluster_share", "cluster_rank"))


def format_profile(profile: DataFrame, limits: DataFrame) -> DataFrame:
    """Raw profile for display: efficiencies x100 with unit ``%``, other
    indicators with their limit's unit (matched by name), rounded to 4
    places, halves to the even digit."""
    eff = (limits.filter(F.col("variable_set") == "efficiency")
                .select(F.col("variable").alias("indicator"), F.lit(True).alias("is_eff"))
                .distinct())
    units = (limits.filter(F.col("variable_set") != "efficiency")
                  .groupBy(F.col("variable").alias("indicator")).agg(F.min("unit").alias("u")))
    j = profile.join(eff, "indicator", "left").join(units, "indicator", "left")
    is_eff = F.coalesce("is_eff", F.lit(False))
    shown = F.when(is_eff, F.col("raw") * 100).otherwise(F.col("raw"))
    return j.select("plant_id", "cluster", "indicator",
                    round_half_even(shown, 4).alias("display"),
                    F.when(is_eff, F.lit("%")).otherwise(F.col("u")).alias("unit"))
