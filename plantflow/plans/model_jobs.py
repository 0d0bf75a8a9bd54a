"""Model jobs: candidate predictors, predictor selection, decision trees per
plant and target, their rule tables, scoring and result shaping.

Every model target is either a measure of the analysis table, whose class is
its equal-width range label per plant, or the water-quality regime
(``quality_cluster``), labelled by the fixed COD rule.  Models are trained for
all registered targets at once, one tree per (plant, target), and stored as
their leaf table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.functions.labels import label_ordinal
from plantflow.operators import models as M
from plantflow.operators import profile as PR
from plantflow.operators import scenarios as SC
from plantflow.operators import trees as TR
from plantflow.plans import daily_table as D
from plantflow.sources.tables import fresh_path, materialize, read_table

# Measures whose bounds the what-if screen shows by default.
BOUND_VARIABLES = ("bio_ctl_do_mean_z1", "bio_ctl_do_mean_z2", "ins_air1", "ins_air2")


def candidate_predictors(spark: SparkSession, root: str) -> DataFrame:
    """Ordered candidate predictors of every model target."""
    return M.candidate_predictors(read_table(spark, root, "variable_roles"))


class ModelInputs:
    """Shared inputs of the model jobs for one period, built once per job."""

    def __init__(self, spark: SparkSession, root: str, period: str = defaults.PERIOD,
                 as_of: datetime.date = defaults.AS_OF, targets=None,
                 bins: int = defaults.BINS, k: int = defaults.TOP_K, rows: DataFrame | None = None):
        """``rows``: part of the period's analysis rows, to learn from these alone."""
        self.spark, self.root, self.bins, self.k = spark, root, bins, k
        self._classes = None
        self._trained = None
        self.rows = rows if rows is not None else materialize(D.period_rows(spark, root, period, as_of))
        columns = [c for c in self.rows.columns if c not in ("plant_id", "day", "station_id")]
        self.candidates = candidate_predictors(spark, root)
        registered = [r["target"] for r in self.candidates.select("target").collect()]
        modelable = [t for t in registered if t in columns or t == M.REGIME_TARGET]
        self.targets = sorted(targets if targets is not None else modelable)
        pairs = M.model_candidates(self.candidates.filter(F.col("target").isin(*self.targets)), columns)
        self.pairs = sorted((r["target"], r["candidate"]) for r in pairs.collect())
        self.variables = sorted({candidate for _, candidate in self.pairs})

    def row_values(self, rows: DataFrame | None = None) -> DataFrame:
        """(plant_id, day, x): every candidate's value per row, as a map."""
        rows = self.rows if rows is None else rows
        return rows.select("plant_id", "day", self._named(F.col).alias("x"))

    def means(self) -> DataFrame:
        """(plant_id, means): every candidate's mean over the rows, as a map."""
        return self.rows.groupBy("plant_id").agg(self._named(F.avg).alias("means"))

    def _named(self, value) -> Column:
        names = self.variables
        return F.map_from_arrays(F.array(*[F.lit(n) for n in names]).cast("array<string>"),
                                 F.array(*[value(n).cast("double") for n in names]).cast("array<double>"))

    def classes(self) -> DataFrame:
        """(plant_id, day, target, class) of every row, computed once."""
        if self._classes is None:
            self._classes = materialize(M.class_labels(self.rows, self.targets, self.bins))
        return self._classes

    def leave_out(self, trained: DataFrame) -> None:
        """Forget the (plant_id, target) pairs in ``trained``: they have a model."""
        self._trained = trained.groupBy("plant_id").agg(F.collect_set("target").alias("trained"))
        self._classes = materialize(self.classes().join(trained, ["plant_id", "target"], "left_anti"))

    def day_ranges(self) -> DataFrame:
        """(plant_id, classes, bins) of every row: the class of each target without a
        model and the range number of each candidate, as arrays in list order."""
        measures = [t for t in self.targets if t in self.rows.columns]
        rows = PR.range_numbers(self.rows, self.variables + measures, self.bins)
        n = len(self.variables)
        classes = {t: F.get("ranges", F.lit(n + i)).cast("string") for i, t in enumerate(measures)}
        if M.REGIME_TARGET in self.targets:
            classes[M.REGIME_TARGET] = PR.regime_label(rows)
        if self._trained is not None:
            rows = rows.join(self._trained, "plant_id", "left")
            classes = {t: F.when(~F.coalesce(F.array_contains("trained", t), F.lit(False)), c)
                       for t, c in classes.items()}
        return rows.select("plant_id", F.array(*[classes.get(t, F.lit(None)) for t in self.targets]).alias("classes"),
                           F.slice("ranges", 1, n).alias("bins"))

    def selected(self) -> DataFrame:
        gains = M.information_gain(self.day_ranges(), self.targets, self.variables, self.pairs)
        return M.top_predictors(gains, self.k)

    def training(self, selected: DataFrame) -> DataFrame:
        preds = (selected.groupBy("plant_id", "target")
                 .agg(F.array_sort(F.collect_list(F.struct("rank", "predictor"))).alias("p"))
                 .select("plant_id", "target",
                         F.transform("p", lambda s: s["predictor"]).alias("predictors")))
        classes = self.classes().filter(F.col("class").isNotNull())
        plants = classes.select("plant_id", "target").distinct()
        preds = (plants.join(preds, ["plant_id", "target"], "left")
                 .withColumn("predictors", F.coalesce("predictors",
                                                      F.array().cast("array<string>"))))
        return (classes.join(self.row_values(), ["plant_id", "day"])
                .join(preds, ["plant_id", "target"])
                .withColumn("features", F.transform(
                    "predictors", lambda p: F.try_element_at(F.col("x"), p))))


def select_predictors(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                      as_of: datetime.date = defaults.AS_OF, targets=None,
                      k: int = defaults.TOP_K, bins: int = defaults.BINS) -> DataFrame:
    """The k most informative candidates of each target per plant."""
    return ModelInputs(spark, root, period, as_of, targets, bins, k).selected()


def fit_models(spark: SparkSession, root: str, period: str = defaults.PERIOD,
               as_of: datetime.date = defaults.AS_OF, targets=None,
               model_path: str | None = None,
               max_depth: int = defaults.TREE_DEPTH,
               inputs: ModelInputs | None = None) -> tuple[str, ModelInputs]:
    """Trains every (plant, target) tree and stores its leaf table at
    ``model_path`` (a fresh workspace folder when not given)."""
    inputs = inputs or ModelInputs(spark, root, period, as_of, targets)
    path = model_path or fresh_path(spark, "models")
    selected = inputs.selected()
    selected.write.mode("overwrite").parquet(f"{path}/predictors")
    selected = spark.read.parquet(f"{path}/predictors")
    leaves = TR.train_trees(inputs.training(selected), max_depth)
    leaves.write.mode("overwrite").parquet(f"{path}/leaves")
    return path, inputs


def load_leaves(spark: SparkSession, model_path: str) -> DataFrame:
    """The stored leaf tables of all models under ``model_path``."""
    return spark.read.parquet(f"{model_path}/leaves")


def train_tree(spark: SparkSession, root: str, period: str = defaults.PERIOD,
               as_of: datetime.date = defaults.AS_OF, targets=None,
               model_path: str | None = None) -> DataFrame:
    """Train and store one tree per plant and target; one row per model."""
    path, _ = fit_models(spark, root, period, as_of, targets, model_path)
    return TR.tree_summary(load_leaves(spark, path))


def tree_rules(spark: SparkSession, root: str, period: str = defaults.PERIOD,
               as_of: datetime.date = defaults.AS_OF, targets=None,
               model_path: str | None = None) -> DataFrame:
    """One row per leaf: conditions, predicted class and class counts."""
    path, _ = fit_models(spark, root, period, as_of, targets, model_path)
    return load_leaves(spark, path).select(
        "plant_id", "target", "leaf_id", "condition", "prediction", "counts")


def score_rows(leaves: DataFrame, inputs: ModelInputs, rows: DataFrame | None = None,
               classes: DataFrame | None = None) -> DataFrame:
    """Actual and predicted class of every analysis row under its model.

    A NULL predictor takes the plant's mean over the rows of ``inputs``, as in
    :func:`rule_table_scores`.  ``rows`` and their ``classes`` default to those of
    ``inputs``.
    """
    models = leaves.select("plant_id", "target", "predictors").distinct()
    classes = inputs.classes() if classes is None else classes
    rows = (inputs.row_values(rows).join(models, "plant_id").join(inputs.means(), "plant_id", "left")
            .join(classes, ["plant_id", "day", "target"], "left"))
    raw = F.transform("predictors", lambda p: F.try_element_at(F.col("x"), p))
    filled = F.transform("predictors", lambda p: F.coalesce(F.try_element_at(F.col("x"), p),
                                                            F.try_element_at(F.col("means"), p)))
    rows = rows.select("plant_id", "target", "day", F.col("class").alias("actual"), raw.alias("values"),
                       F.map_from_arrays("predictors", filled).alias("x"))
    scored = TR.match_leaves(rows, leaves.select("plant_id", "target", "conds", "prediction"))
    return scored.select("plant_id", "target", "day", "actual",
                         F.col("prediction").alias("predicted"),
                         F.col("values").alias("predictors"))


def score_history(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: datetime.date = defaults.AS_OF, targets=None,
                  model_path: str | None = None) -> DataFrame:
    """Actual and predicted class of each plant day under its stored model."""
    path, inputs = fit_models(spark, root, period, as_of, targets, model_path)
    return score_rows(load_leaves(spark, path), inputs)


def backtest(leaves: DataFrame, inputs: ModelInputs, later: DataFrame) -> DataFrame:
    """How well models that learnt from the rows of ``inputs`` predict the ``later`` rows.

    Later values are put into the ranges of the earlier ones, those outside into the
    nearest.  One row per model with classified later rows: ``n_train``, ``n_test``,
    ``accuracy``, and ``baseline``, the share that the most common earlier class
    (ties to the lowest label) would get right.
    """
    classes = M.class_labels(later, inputs.targets, inputs.bins, learnt_from=inputs.rows)
    scored = score_rows(leaves, inputs, later, classes).where("actual IS NOT NULL")
    earlier = inputs.classes().where("class IS NOT NULL").groupBy("plant_id", "target", "class").agg(F.count("*").alias("n"))
    usual = earlier.groupBy("plant_id", "target").agg(
        F.sum("n").alias("n_train"), F.max_by("class", F.struct("n", -label_ordinal(F.col("class")))).alias("usual"))
    return (scored.join(usual, ["plant_id", "target"]).groupBy("plant_id", "target")
            .agg(F.first("n_train").alias("n_train"), F.count("*").alias("n_test"),
                 F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
                 F.avg((F.col("usual") == F.col("actual")).cast("double")).alias("baseline")))


def model_backtest(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF, cut: datetime.date = datetime.date(2022, 12, 31),
                   targets=("quality_cluster", "eff_bod5_conc", "power_kwh")) -> DataFrame:
    """Train every plant's models on the days up to ``cut`` and predict the days after it."""
    rows = materialize(D.period_rows(spark, root, period, as_of))
    inputs = ModelInputs(spark, root, targets=list(targets), rows=rows.where(F.col("day") <= F.lit(cut)))
    path, _ = fit_models(spark, root, inputs=inputs)
    return backtest(load_leaves(spark, path), inputs, rows.where(F.col("day") > F.lit(cut)))


def daily_error(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                as_of: datetime.date = defaults.AS_OF, targets=None) -> DataFrame:
    """Per plant day, actual and predicted class ordinals and their distance."""
    return M.daily_error(score_history(spark, root, period, as_of, targets))


def predictor_bounds(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                     as_of: datetime.date = defaults.AS_OF,
                     variables=BOUND_VARIABLES) -> DataFrame:
    """Min, mean, max and the widened what-if range of each predictor."""
    rows = D.period_rows(spark, root, period, as_of)
    return bounds_of(PR.to_long(rows, list(variables)))


def bounds_of(long: DataFrame) -> DataFrame:
    stats = long.groupBy("plant_id", "variable").agg(
        F.min("value").alias("min_value"), F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"))
    d = (F.col("max_value") - F.col("min_value")) * F.lit(0.1)
    return stats.select("plant_id", "variable", "min_value", "mean_value", "max_value",
                        F.when(F.col("min_value").isNotNull(),
                               F.greatest(F.lit(0.0), F.col("min_value") - d)).alias("lo"),
                        (F.col("max_value") + d).alias("hi"))


def rule_table_scores(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Prediction and confidence of each row from a rule table alone.

    ``rows`` are analysis rows; ``rules`` carry plant_id, target, condition,
    prediction and counts.  A NULL attribute takes the plant's mean of it.
    """
    parsed = TR.parse_conditions(rules)
    attrs = sorted({r["a"] for r in parsed.select(F.explode(
        F.transform("conds", lambda c: c["attribute"])).alias("a")).distinct().collect()})
    attrs = [a for a in attrs if a in rows.columns]
    means = rows.groupBy("plant_id").agg(*[F.avg(a).alias(f"mean_{a}") for a in attrs])
    x = F.map_from_arrays(F.array(*[F.lit(a) for a in attrs]),
                          F.array(*[F.coalesce(F.col(a).cast("double"), F.col(f"mean_{a}"))
                                    for a in attrs]))
    scored_rows = rows.join(means, "plant_id").select("plant_id", "day", x.alias("x"))
    leaves = parsed.select("plant_id", "target", "conds", "prediction", "counts")
    matched = TR.match_leaves(scored_rows, leaves, keys=("plant_id",))
    return matched.select("plant_id", "target", "day", "prediction",
                          TR.leaf_confidence(F.col("counts"), F.col("prediction"))
                          .alias("confidence"))


def apply_rules(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                as_of: datetime.date = defaults.AS_OF, targets=None,
                model_path: str | None = None) -> DataFrame:
    """Predicted class and confidence of period rows from stored rule tables."""
    path, inputs = fit_models(spark, root, period, as_of, targets, model_path)
    rules = load_leaves(spark, path).select("plant_id", "target", "condition", "prediction",
                                            "counts")
    return rule_table_scores(inputs.rows, rules)


def confusion_matrix(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                     as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Counts of days by predicted and actual regime, from the fixed COD
    regime rule (actual) against the fixed BOD5 rule (predicted)."""
    rows = D.period_rows(spark, root, period, as_of)
    col, cuts = PR.PREDICTED_BY_BOD
    scored = (rows.select("plant_id", PR.regime_label(rows).alias("actual"),
                          PR.threshold_label(F.col(col), cuts).alias("predicted"))
              .na.drop(subset=["actual", "predicted"]))
    return M.confusion_matrix(scored)


def confusion_long(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """The confusion matrix as (actual, predicted, n) cells."""
    return M.confusion_long(confusion_matrix(spark, root, period, as_of))


def leaf_summary(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                 as_of: datetime.date = defaults.AS_OF, targets=None) -> DataFrame:
    """Per leaf, its class counts as readable lines."""
    return M.leaf_summary(tree_rules(spark, root, period, as_of, targets))


def rule_conditions(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                    as_of: datetime.date = defaults.AS_OF, targets=None) -> DataFrame:
    """Every tree rule split into its ordered conditions."""
    return M.rule_conditions(tree_rules(spark, root, period, as_of, targets))


def rule_graph(spark: SparkSession, root: str, period: str = defaults.PERIOD,
               as_of: datetime.date = defaults.AS_OF, targets=None) -> DataFrame:
    """The node graph of every tree, rebuilt from its rules."""
    return M.rule_graph(tree_rules(spark, root, period, as_of, targets))


def score_scenarios(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                    as_of: datetime.date = defaults.AS_OF, targets=None,
                    model_path: str | None = None) -> DataFrame:
    """What-if scoring of every simulate request against its plant's model."""
    path, inputs = fit_models(spark, root, period, as_of, targets, model_path)
    bounds = bounds_of(PR.to_long(inputs.rows, inputs.variables))
    requests = read_table(spark, root, "scenario_requests")
    return SC.score_scenarios(requests, load_leaves(spark, path), bounds)


def best_settings(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: datetime.date = defaults.AS_OF, targets=None,
                  model_path: str | None = None, bins: int = defaults.BINS) -> DataFrame:
    """Set-point search for every optimise request with a model."""
    path, inputs = fit_models(spark, root, period, as_of, targets, model_path)
    edges = PR.bin_edges(PR.to_long(inputs.rows, inputs.variables), bins)
    requests = read_table(spark, root, "scenario_requests")
    return SC.best_settings(requests, load_leaves(spark, path), edges, bins)
