"""Water-quality profile jobs over one period of the analysis table.

Regime labels: the profile and forecast jobs label each day with a fixed rule
on effluent COD (``cluster_0`` below 45 mg/l, ``cluster_1`` below 55,
``cluster_2`` below 65, else ``cluster_3``) so their results can be checked
exactly; ``cluster_days`` fits the regimes with k-means instead.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.functions.labels import clean_label, label_ordinal
from plantflow.functions.measures import rescale
from plantflow.operators import clustering as C
from plantflow.operators import profile as PR
from plantflow.plans import daily_table as D
from plantflow.sources.tables import materialize, read_table

# Measures binned by default by the range jobs.
BIN_VARIABLES = ("eff_bod5_conc", "eff_cod_conc", "bio_ctl_do_mean_z1",
                 "bio_ctl_do_mean_z2", "ins_air1", "ins_air2")


def _limits(spark, root):
    return read_table(spark, root, "discharge_limits")


def period_rows(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Analysis rows of a period, computed once and checkpointed.

    The profile jobs read these rows several times (values, per-plant
    statistics, month grids); the checkpoint holds one row per plant and
    day, small next to the raw cells it is built from, and spares
    rebuilding the table from the cells for every branch of the plan.
    """
    return materialize(D.period_rows(spark, root, period, as_of))


def labelled_rows(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Period rows with the COD regime label; unlabelled days dropped."""
    return PR.labelled(period_rows(spark, root, period, as_of))


def normalize_indicators(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                         as_of: datetime.date = defaults.AS_OF,
                         variable_set: str = defaults.VARIABLE_SET,
                         method: str = "limit") -> DataFrame:
    """The set's five indicators per plant day on one scale."""
    limits = _limits(spark, root)
    names = [v for v, _, _ in PR.set_variables(limits, variable_set)]
    long = PR.to_long(period_rows(spark, root, period, as_of), names)
    return (PR.normalize(long, limits, variable_set, method)
            .select("plant_id", "day", "variable", "value", "normalized"))


def cluster_days(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                 as_of: datetime.date = defaults.AS_OF,
                 variable_set: str = defaults.VARIABLE_SET,
                 k: int = defaults.N_CLUSTERS) -> DataFrame:
    """Each plant day labelled with one of k water-quality regimes (k-means
    on the indicators over their limits; days without all five get none)."""
    limits = _limits(spark, root)
    variables = PR.set_variables(limits, variable_set)
    rows = period_rows(spark, root, period, as_of)
    vectors = rows.select("plant_id", "day",
                          *[(F.col(v) / F.lit(lim)).alias(v) for v, lim, _ in variables])
    return C.cluster_days(vectors, [v for v, _, _ in variables], k)


def cluster_profile(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                    as_of: datetime.date = defaults.AS_OF,
                    variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """Mean of each indicator per plant and regime, over its limit and raw."""
    rows = labelled_rows(spark, root, period, as_of)
    return PR.cluster_profile(rows, _limits(spark, root), variable_set)


def indicator_weights(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                      as_of: datetime.date = defaults.AS_OF,
                      variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """How strongly each indicator separates the regimes (0 to 1)."""
    rows = labelled_rows(spark, root, period, as_of)
    return PR.indicator_weights(rows, _limits(spark, root), variable_set)


def monthly_cluster_days(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                         as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Days per month in each regime, zero-filled."""
    return PR.monthly_cluster_days(labelled_rows(spark, root, period, as_of))


def forecast_clusters(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                      as_of: datetime.date = defaults.AS_OF,
                      horizon: int = defaults.HORIZON) -> DataFrame:
    """Regime days per month extended past the last month by a linear trend."""
    return PR.forecast_clusters(monthly_cluster_days(spark, root, period, as_of), horizon)


def outlier_scores(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF,
                   variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """Per-day distance to the regime's mean, relative to its farthest day."""
    rows = labelled_rows(spark, root, period, as_of)
    return PR.outlier_scores(rows, _limits(spark, root), variable_set)


def mode_anomalies(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF,
                   variable_set: str = defaults.VARIABLE_SET,
                   bins: int = defaults.BINS) -> DataFrame:
    """Per day and indicator: its range, the regime's commonest range and
    whether they differ."""
    rows = labelled_rows(spark, root, period, as_of)
    return PR.mode_anomalies(rows, _limits(spark, root), variable_set, bins)


def binned(spark: SparkSession, root: str, period: str = defaults.PERIOD,
           as_of: datetime.date = defaults.AS_OF, variables=BIN_VARIABLES,
           bins: int = defaults.BINS) -> DataFrame:
    """Long period rows of ``variables`` with their equal-width range."""
    long = PR.to_long(period_rows(spark, root, period, as_of), list(variables))
    return PR.discretize(long, bins)


def discretize(spark: SparkSession, root: str, period: str = defaults.PERIOD,
               as_of: datetime.date = defaults.AS_OF, variables=BIN_VARIABLES,
               bins: int = defaults.BINS) -> DataFrame:
    """Equal-width range of every value per plant and variable."""
    return binned(spark, root, period, as_of, variables, bins).select(
        "plant_id", "day", "variable", "value", "bin", "label")


def range_table(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                as_of: datetime.date = defaults.AS_OF, variables=BIN_VARIABLES,
                bins: int = defaults.BINS) -> DataFrame:
    """Ordered range labels per plant and variable, joined by ', '."""
    long = PR.to_long(period_rows(spark, root, period, as_of), list(variables))
    return PR.range_table(long, bins)


def explode_ranges(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Each variable's joined range list split back into ordered labels."""
    return PR.explode_ranges(range_table(spark, root, period, as_of))


def indicator_shares(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                     as_of: datetime.date = defaults.AS_OF,
                     variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """Two-level shares of the normalised profile."""
    return PR.indicator_shares(cluster_profile(spark, root, period, as_of, variable_set))


def format_profile(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF,
                   variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """The raw profile as displayed: rounded, with units."""
    profile = cluster_profile(spark, root, period, as_of, variable_set)
    return PR.format_profile(profile, _limits(spark, root))


def rescale_profile(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                    as_of: datetime.date = defaults.AS_OF,
                    variable_set: str = defaults.VARIABLE_SET,
                    lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Normalised profile values on a display range, unclamped."""
    profile = cluster_profile(spark, root, period, as_of, variable_set)
    return profile.select("plant_id", "cluster", "indicator", "value",
                          rescale(F.col("value"), lo, hi).alias("scaled"))


def clean_labels(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                 as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Model result labels (``average(x)``, ``count_<range>``) and their
    clean form."""
    limits = _limits(spark, root)
    averages = limits.select(F.concat(F.lit("average("), F.col("variable"), F.lit(")"))
                             .alias("label"))
    counts = (binned(spark, root, period, as_of)
              .filter(F.col("label").isNotNull())
              .select(F.concat(F.lit("count_"), F.col("label")).alias("label")))
    return (averages.unionByName(counts).distinct()
            .select("label", clean_label(F.col("label")).alias("clean")))


def label_ordinal_table(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                        as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Class labels of the range and regime rules with their ordinal."""
    ranges = binned(spark, root, period, as_of).select("label")
    regimes = labelled_rows(spark, root, period, as_of).select(F.col("cluster").alias("label"))
    return (ranges.unionByName(regimes).distinct()
            .select("label", label_ordinal(F.col("label")).alias("ordinal")))
