"""End-to-end jobs: the water-quality report of a period, training of all
registered model targets, and the model store.

Each job writes its tables under one folder and returns a listing of what it
wrote, so a dashboard (or a person) can read the parts it needs.
"""

from __future__ import annotations

import datetime
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.operators import clustering as C
from plantflow.operators import profile as PR
from plantflow.operators import trees as TR
from plantflow.plans import daily_table as D
from plantflow.plans import model_jobs as MJ
from plantflow.sources.tables import fresh_path, materialize, read_table


def _listing(spark: SparkSession, parts: dict[str, str]) -> DataFrame:
    """(part, plant_id, n_rows) of every stored part, read back."""
    out = None
    for name, path in parts.items():
        df = spark.read.parquet(path)
        by = ["plant_id"] if "plant_id" in df.columns else []
        counted = (df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("part"),
                           (F.col("plant_id") if by else F.lit(None).cast("long")).alias("plant_id"),
                           "n_rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def labelled_days(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: datetime.date = defaults.AS_OF, variable_set: str = defaults.VARIABLE_SET,
                  k: int = defaults.N_CLUSTERS) -> DataFrame:
    """The period's days with all indicators of the set, each with its regime
    from k-means on the indicators over their limits."""
    variables = PR.set_variables(read_table(spark, root, "discharge_limits"), variable_set)
    rows = materialize(D.period_rows(spark, root, period, as_of))
    vectors = rows.select("plant_id", "day",
                          *[(F.col(v) / F.lit(lim)).alias(v) for v, lim, _ in variables])
    labels = C.cluster_days(vectors, [v for v, _, _ in variables], k)
    return materialize(rows.join(labels, ["plant_id", "day"]))


def quality_report_profile(spark: SparkSession, root: str,
                           variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """Size and mean indicators of each regime, with each indicator's weight."""
    limits = read_table(spark, root, "discharge_limits")
    days = labelled_days(spark, root, variable_set=variable_set)
    sizes = days.groupBy("plant_id", "cluster").agg(F.count("*").alias("n_days"))
    return (PR.cluster_profile(days, limits, variable_set).join(sizes, ["plant_id", "cluster"])
            .join(PR.indicator_weights(days, limits, variable_set), ["plant_id", "indicator"])
            .select("plant_id", "cluster", "indicator", "n_days", "raw", "value", "weight"))


def quality_report_outliers(spark: SparkSession, root: str,
                            variable_set: str = defaults.VARIABLE_SET) -> DataFrame:
    """Each day's regime and outlier score, and how its indicators depart from the regime's usual range."""
    limits = read_table(spark, root, "discharge_limits")
    days = labelled_days(spark, root, variable_set=variable_set)
    scores = PR.outlier_scores(days, limits, variable_set).select("plant_id", "day", "score")
    return (PR.mode_anomalies(days, limits, variable_set, defaults.BINS).join(scores, ["plant_id", "day"])
            .select("plant_id", "day", "indicator", "cluster", "value", "score", "bin", "mode_bin", "anomaly"))


def quality_report_forecast(spark: SparkSession, root: str,
                            variable_set: str = defaults.VARIABLE_SET,
                            horizon: int = defaults.HORIZON) -> DataFrame:
    """Days per month spent in each regime, continued ``horizon`` months past the last observed one."""
    monthly = materialize(PR.monthly_cluster_days(labelled_days(spark, root, variable_set=variable_set)))
    ahead = PR.forecast_clusters(monthly, horizon)
    return monthly.select("plant_id", "cluster", "month", F.lit(True).alias("observed"),
                          F.col("n_days").cast("double").alias("days")).unionByName(
        ahead.select("plant_id", "cluster", "month", F.lit(False).alias("observed"), F.col("predicted").alias("days")))


def quality_report(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF,
                   variable_set: str = defaults.VARIABLE_SET,
                   path: str | None = None, horizon: int = defaults.HORIZON,
                   k: int = defaults.N_CLUSTERS) -> DataFrame:
    """Water-quality report of a period.

    Days are clustered into regimes by k-means on their indicators over the
    discharge limits; on those labels it stores the normalised and raw
    cluster profiles, indicator weights, monthly regime days with their
    forecast and per-day outlier scores.  Returns (part, plant_id, n_rows).
    """
    limits = read_table(spark, root, "discharge_limits")
    labelled = labelled_days(spark, root, period, as_of, variable_set, k)
    labels = labelled.select("plant_id", "day", "cluster")
    base = path or fresh_path(spark, "quality_report")
    profile = PR.cluster_profile(labelled, limits, variable_set)
    monthly = PR.monthly_cluster_days(labelled)
    parts = {
        "labels": labels,
        "profile": profile,
        "weights": PR.indicator_weights(labelled, limits, variable_set),
        "monthly": monthly,
        "forecast": PR.forecast_clusters(monthly, horizon),
        "outliers": PR.outlier_scores(labelled, limits, variable_set),
    }
    written = {}
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        written[name] = f"{base}/{name}"
    return _listing(spark, written)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


MODEL_PARTS = ("rules", "weights", "scores", "confusion", "ranges")


def stored_models(spark: SparkSession, store: str, part: str = "catalogue") -> DataFrame | None:
    """A part of the model store without dropped models; None while there is no store."""
    rows, dropped = _stored(spark, f"{store}/{part}"), _stored(spark, f"{store}/dropped")
    if rows is None or dropped is None:
        return rows
    return rows.join(dropped, ["plant_id", "target", "run"], "left_anti").select(*rows.columns)


def train_targets(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: datetime.date = defaults.AS_OF, store: str | None = None,
                  targets=None) -> DataFrame:
    """Train and store a model for every plant and registered target that has none.

    The store keeps a catalogue of models and, per model, its rules,
    selected predictors (weights), daily scores, confusion matrix and the
    predictors' ranges.  A second run trains nothing; a plant added later gets
    its own models.  Returns the catalogue.
    """
    store = store or fresh_path(spark, "model_store")
    inputs = MJ.ModelInputs(spark, root, period, as_of, targets)
    catalogue = stored_models(spark, store)
    if catalogue is not None:
        inputs.leave_out(catalogue.select("plant_id", "target"))
    if not inputs.classes().filter(F.col("class").isNotNull()).isEmpty():
        run = fresh_path(spark, "model_runs")
        path, inputs = MJ.fit_models(spark, root, period, as_of, model_path=run, inputs=inputs)
        leaves = MJ.load_leaves(spark, path)
        weights = spark.read.parquet(f"{path}/predictors")
        scores = materialize(MJ.score_rows(leaves, inputs))
        confusion = (scores.filter(F.col("actual").isNotNull())
                     .groupBy("plant_id", "target", "predicted", "actual")
                     .agg(F.count(F.lit(1)).alias("n")))
        ranges = PR.range_table(PR.to_long(inputs.rows, inputs.variables), inputs.bins)
        parts = {
            "rules": leaves,
            "weights": weights,
            "scores": scores,
            "confusion": confusion,
            "ranges": weights.select("plant_id", "target", F.col("predictor").alias("variable"))
                             .join(ranges, ["plant_id", "variable"]),
            # Last: a model counts as stored once all its parts are.
            "catalogue": TR.tree_summary(leaves).withColumn("trained_for", F.lit(as_of)),
        }
        for name, df in parts.items():
            df.withColumn("run", F.lit(run.rsplit("/", 1)[-1])).write.mode("append").parquet(f"{store}/{name}")
    return stored_models(spark, store).drop("run")


def drop_models(spark: SparkSession, store: str, targets: list[str]) -> list[str]:
    """Drop the models of ``targets`` for all plants; returns the names that the
    store does not hold.  Dropped models are marked, so other models' files stay
    as they are, and the next training makes new ones."""
    models = stored_models(spark, store).filter(F.col("target").isin(*targets)).select("plant_id", "target", "run")
    known = {r["target"] for r in models.select("target").distinct().collect()}
    if known:
        materialize(models).write.mode("append").parquet(f"{store}/dropped")
    return sorted(set(targets) - known)


def model_store_drop(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                     as_of: datetime.date = defaults.AS_OF,
                     targets=("quality_cluster", "eff_bod5_conc", "power_kwh"),
                     drop=("eff_bod5_conc", "no_such_target")) -> DataFrame:
    """Fill a new model store, drop some targets, and list every trained model
    with the rows that the store still holds for it."""
    store = fresh_path(spark, "model_store")
    trained = materialize(train_targets(spark, root, period, as_of, store, list(targets)).select("plant_id", "target"))
    unknown = drop_models(spark, store, list(drop))
    if unknown:
        warnings.warn(f"no stored model of {', '.join(unknown)}", stacklevel=2)
    kept = None
    for part in MODEL_PARTS:
        rows = stored_models(spark, store, part).select("plant_id", "target")
        kept = rows if kept is None else kept.unionByName(rows)
    left = kept.groupBy("plant_id", "target").agg(F.count("*").alias("n"))
    models = stored_models(spark, store).select("plant_id", "target", F.lit(False).alias("gone"))
    return (trained.join(models, ["plant_id", "target"], "left").join(left, ["plant_id", "target"], "left")
            .select("plant_id", "target", F.coalesce("gone", F.lit(True)).alias("dropped"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("rows_left")))
