"""Decision trees per plant and target, and scoring from their rule tables.

Training runs as a grouped ``applyInPandas`` over (plant_id, target): all
models of the fleet are fitted in parallel in one stage.  A group holds at
most one row per day of the training period, so its size is bounded by the
calendar.  The fitted tree is kept only as its leaf table (conditions,
prediction, class counts, imputation means): scoring joins rows to the
leaves of their model and keeps the one leaf whose conditions all hold, so
it runs inside the JVM and needs no model object.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.labels import clean_label

from plantflow.runtime import ship_package

LEAF_SCHEMA = (
    "plant_id bigint, target string, leaf_id int, condition string, "
    "conds array<struct<feature:int,attribute:string,op:string,threshold:double>>, "
    "prediction string, counts array<struct<label:string,n:bigint>>, depth int, "
    "predictors array<string>, means array<double>, n_train bigint"
)


def _entropy(counts: np.ndarray) -> float:
    n = counts.sum()
    if n == 0:
        return 0.0
    p = counts[counts > 0] / n
    return float(-(p * np.log2(p)).sum())


def _best_split(x: np.ndarray, y: np.ndarray, n_classes: int):
    """Best (gain, feature, threshold) over all features; thresholds are
    midpoints between consecutive distinct values.  Ties: first feature, then
    smallest threshold."""
    n = len(y)
    parent = _entropy(np.bincount(y, minlength=n_classes))
    best = (0.0, None, None)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        xs, ys = x[order, f], y[order]
        onehot = np.zeros((n, n_classes))
        onehot[np.arange(n), ys] = 1
        left = np.cumsum(onehot, axis=0)[:-1]
        right = left[-1] + onehot[-1] - left if n > 1 else left
        cut = np.nonzero(xs[1:] > xs[:-1])[0]
        if len(cut) == 0:
            continue
        nl = left[cut].sum(axis=1)
        nr = n - nl

        def h(m, tot):
            p = np.where(m > 0, m / tot[:, None], 1.0)
            return -(np.where(m > 0, p * np.log2(p), 0.0)).sum(axis=1)

        child = (nl * h(left[cut], nl) + nr * h(right[cut], nr)) / n
        gains = parent - child
        i = int(np.argmax(gains))
        if gains[i] > best[0] + 1e-12:
            t = (xs[cut[i]] + xs[cut[i] + 1]) / 2.0
            best = (float(gains[i]), f, float(t))
    return best


def fit_tree(x: np.ndarray, y: np.ndarray, n_classes: int, max_depth: int):
    """Entropy tree with binary thresholds; returns its leaves as
    (conditions, class counts, depth), conditions being (feature, op, t)."""
    leaves = []

    def grow(idx, conds, depth):
        counts = np.bincount(y[idx], minlength=n_classes)
        if depth >= max_depth or (counts > 0).sum() <= 1:
            leaves.append((conds, counts, depth))
            return
        gain, f, t = _best_split(x[idx], y[idx], n_classes)
        if f is None:
            leaves.append((conds, counts, depth))
            return
        go_left = x[idx, f] <= t
        grow(idx[go_left], conds + [(f, "<=", t)], depth + 1)
        grow(idx[~go_left], conds + [(f, ">", t)], depth + 1)

    grow(np.arange(len(y)), [], 0)
    return leaves


def _fit_group(max_depth: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        plant, target = pdf["plant_id"].iloc[0], pdf["target"].iloc[0]
        names = list(pdf["predictors"].iloc[0])
        x = np.array([list(v) for v in pdf["features"]], dtype=float).reshape(len(pdf), len(names))
        means = np.array([np.nanmean(x[:, j]) if np.any(~np.isnan(x[:, j])) else np.nan
                          for j in range(len(names))])
        x = np.where(np.isnan(x), means[None, :], x)
        labels = sorted(set(pdf["class"]))
        code = {c: i for i, c in enumerate(labels)}
        y = np.array([code[c] for c in pdf["class"]], dtype=int)
        rows = []
        for leaf_id, (conds, counts, depth) in enumerate(fit_tree(x, y, len(labels), max_depth)):
            text = " & ".join(f"{names[f]} {op} {t!r}" for f, op, t in conds)
            rows.append({
                "plant_id": plant, "target": target, "leaf_id": leaf_id, "condition": text,
                "conds": [{"feature": f, "attribute": names[f], "op": op, "threshold": t}
                          for f, op, t in conds],
                "prediction": labels[int(np.argmax(counts))],
                "counts": [{"label": labels[i], "n": int(counts[i])} for i in range(len(labels))],
                "depth": depth, "predictors": names,
                "means": [None if np.isnan(m) else float(m) for m in means],
                "n_train": len(y),
            })
        return pd.DataFrame(rows)
    return fit


def train_trees(training: DataFrame, max_depth: int) -> DataFrame:
    """Leaf table of one tree per (plant_id, target).

    ``training``: plant_id, target, day, class (non-null), predictors
    (names in rank order) and features (their values, NULLs allowed; a NULL
    is replaced by the feature's mean over the training rows).
    """
    ship_package(training.sparkSession)
    return (training.select("plant_id", "target", "class", "predictors", "features")
            .groupBy("plant_id", "target")
            .applyInPandas(_fit_group(max_depth), LEAF_SCHEMA))


def tree_summary(leaves: DataFrame) -> DataFrame:
    """One row per model: training rows, leaves, depth and training accuracy."""
    hits = F.aggregate("counts", F.lit(0).cast("long"),
                       lambda acc, c: F.greatest(acc, c["n"]))
    return (leaves.groupBy("plant_id", "target")
            .agg(F.first("n_train").alias("n_train"),
                 F.count(F.lit(1)).cast("int").alias("n_leaves"),
                 F.max("depth").alias("depth"),
                 (F.sum(hits) / F.first("n_train")).alias("train_accuracy")))


def parse_conditions(rules: DataFrame) -> DataFrame:
    """Adds ``conds`` parsed from the ``condition`` text of a rule table:
    each ``attribute op threshold`` part of the `` & `` list."""
    parts = F.when(F.col("condition") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("condition"), " & "))

    def one(p):
        test = F.substring(p, F.instr(p, " ") + 1, 1 << 30)
        return F.struct(F.substring_index(p, " ", 1).alias("attribute"),
                        F.substring_index(test, " ", 1).alias("op"),
                        F.substring_index(test, " ", -1).cast("double").alias("threshold"))
    return rules.withColumn("conds", F.transform(parts, one))


def leaf_confidence(counts, label) -> F.Column:
    """Share of ``label`` among a leaf's class counts; ``range2`` and
    ``range2 [1.00 - 2.00]`` are the same class."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c["n"])
    hit = F.aggregate(counts, F.lit(0).cast("long"),
                      lambda a, c: a + F.when(clean_label(c["label"]) == clean_label(label), c["n"]).otherwise(0))
    return F.try_divide(hit.cast("double"), total.cast("double"))


def condition_holds(value: Column, condition: Column) -> Column:
    """Whether ``value`` passes a leaf's ``condition``; NULL for a NULL value."""
    return F.when(condition["op"] == "<=", value <= condition["threshold"]).otherwise(
        value > condition["threshold"])


def match_leaves(rows: DataFrame, leaves: DataFrame, keys=("plant_id", "target")) -> DataFrame:
    """Rows with the columns of the one leaf of their model whose conditions all hold.

    ``rows`` carry the model keys and ``x``, a map from attribute name to the
    value used for scoring.  A model's leaves (at most 2^depth) travel as one
    array, from which each row picks its own; a row that reaches no leaf is left out.
    """
    model = ["plant_id", "target"]
    models = leaves.groupBy(*model).agg(
        F.collect_list(F.struct(*[c for c in leaves.columns if c not in model])).alias("leaves"))
    reached = F.filter("leaves", lambda leaf: F.forall(leaf["conds"], lambda c: condition_holds(
        F.try_element_at(F.col("x"), c["attribute"]), c)))
    return rows.join(models, list(keys)).select(*model, *[c for c in rows.columns if c not in model],
                                                F.inline(reached))
