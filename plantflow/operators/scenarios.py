"""What-if scoring and set-point search against stored rule tables.

Both work on tables of requests, not one request at a time, and hold each
model as one array of leaves (at most 2^depth).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators import trees as TR


def model_predictors(leaves: DataFrame) -> DataFrame:
    """(plant_id, target, predictors) of every stored model, in rank order."""
    return leaves.select("plant_id", "target", "predictors").distinct()


def setting_values(requests: DataFrame, models: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per simulate request, the value of each model predictor.

    A setting matches a predictor by trimmed, lower-cased name; of repeated
    names the last entry wins; a missing or NULL value takes the plant's
    mean of the predictor.  Values are rounded to 2 decimals.
    """
    means = (bounds.groupBy("plant_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("variable", "mean_value")))
                  .alias("means")))
    j = (requests.join(models, ["plant_id", "target"], "left")
         .join(means, "plant_id", "left"))

    def pick(p):
        hits = F.filter("settings", lambda s: F.lower(F.trim(s["name"])) == F.lower(F.trim(p)))
        given = F.try_element_at(hits, F.lit(-1))["value"]
        return F.round(F.coalesce(given, F.try_element_at(F.col("means"), p)), 2)

    values = F.transform("predictors", pick)
    return j.withColumn("x", F.when(F.col("predictors").isNotNull(),
                                    F.map_from_arrays("predictors", values)))


def score_scenarios(requests: DataFrame, leaves: DataFrame, bounds: DataFrame) -> DataFrame:
    """Prediction and confidence per simulate request; NULL without a model."""
    sims = requests.filter(F.col("kind") == "simulate").select(
        "request_id", "plant_id", "target", "settings")
    valued = setting_values(sims, model_predictors(leaves), bounds)
    rules = leaves.select("plant_id", "target", "conds", "prediction", "counts")
    scored = (TR.match_leaves(valued.filter(F.col("x").isNotNull()), rules)
              .select("request_id", "prediction",
                      TR.leaf_confidence(F.col("counts"), F.col("prediction")).alias("confidence")))
    return sims.select("request_id").join(scored, "request_id", "left")


def leaf_boxes(leaves: DataFrame, edges: DataFrame, bins: int) -> DataFrame:
    """Adds ``box``: per model predictor, in rank order, the numbers of the ranges
    whose midpoint passes all of the leaf's conditions on that predictor."""
    ranges = (edges.groupBy("plant_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("variable", F.struct("lo", "width"))))
                   .alias("ranges")))

    def passing(p):
        tests = F.filter("conds", lambda c: c["attribute"] == p)
        edge = F.try_element_at(F.col("ranges"), p)
        return F.filter(F.sequence(F.lit(1), F.lit(bins)), lambda b: F.forall(
            tests, lambda c: TR.condition_holds(edge["lo"] + (b - F.lit(0.5)) * edge["width"], c)))

    return (leaves.join(ranges, "plant_id", "left")
            .withColumn("box", F.transform("predictors", passing)).drop("ranges"))


def best_settings(requests: DataFrame, leaves: DataFrame, edges: DataFrame,
                  bins: int) -> DataFrame:
    """Per optimise request: the ranges maximising the wanted class's share
    of the reached leaf, some predictors pinned to a range.

    Ties go to the smallest ranges compared in predictor order.  Reports the
    predicted class of that leaf (which may differ from the wanted one) and
    its share x 100 rounded to 3 decimals.  A request whose pins name a range
    that does not exist has no result.

    All range combinations that reach one leaf score alike and form a box, so
    the best combination is the smallest corner of one of the model's boxes.
    """
    models = (leaf_boxes(leaves, edges, bins).groupBy("plant_id", "target")
              .agg(F.first("predictors").alias("predictors"),
                   F.collect_list(F.struct("box", "prediction", "counts")).alias("leaves")))
    opt = (requests.filter((F.col("kind") == "optimise") & F.col("wanted_class").isNotNull())
           .join(models, ["plant_id", "target"]))

    def pin(p):
        hits = F.filter(F.coalesce(F.col("pinned"), F.array().cast("array<struct<name:string,bin:string>>")),
                        lambda s: F.lower(F.trim(s["name"])) == F.lower(F.trim(p)))
        label = F.try_element_at(hits, F.lit(-1))["bin"]
        return F.regexp_extract(label, r"^range([0-9]+)", 1).try_cast("int")

    def corner(leaf):
        # The smallest allowed range of each predictor; NULL where none is left.
        return F.zip_with(leaf["box"], F.col("pins"), lambda allowed, p: F.when(
            p.isNull(), F.array_min(allowed)).when(F.array_contains(allowed, p), p))

    scored = F.transform("leaves", lambda leaf: F.struct(
        (-TR.leaf_confidence(leaf["counts"], F.col("wanted_class"))).alias("rank"),
        corner(leaf).alias("bins"), leaf["prediction"].alias("predicted"),
        F.round(TR.leaf_confidence(leaf["counts"], leaf["prediction"]) * 100, 3).alias("confidence")))
    reachable = F.filter(scored, lambda s: F.forall(s["bins"], lambda b: b.isNotNull()))
    return (opt.withColumn("pins", F.transform("predictors", pin))
            .select("request_id", F.inline(F.slice(F.array_sort(reachable), 1, 1)))
            .select("request_id", "bins", "predicted", "confidence"))
