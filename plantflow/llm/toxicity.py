"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are few, and the corpus at large is a blend of both kinds.  A logistic model is fitted to the corrected risk

    prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)])

where ``prior`` is the toxic share among unlabelled texts.  Features are the
presence of words and of word beginnings, so inflected forms count together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.llm.text_arrays import mix, text_slices, words_of
from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

THRESHOLD = 0.3
FEATURE_BITS = 22
# Bytes of a word's beginning that make a feature; None is the whole word.
BEGINNINGS = (None, 4, 5, 6, 7)
# Classifiers, each with its own unlabelled texts; their scores are averaged.
MODELS = 3
# Most confirmed toxic texts, and most unlabelled texts of one classifier.
MOST_TOXIC = 3000
MOST_UNLABELLED = 4000
# A feature must be this many times as frequent in toxic texts, by this many standard errors.
LEAST_RATIO = 3
LEAST_ERRORS = 5
STEPS = 300
LEARNING_RATE = 0.1
PENALTY = 1e-4


def _features(part) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every word and word beginning of a slice."""
    words = words_of(part)
    rows = np.repeat(np.arange(part.last - part.first), np.diff(words.rows))
    columns = [(mix(words.hashes(most) + np.uint64(place)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
               for place, most in enumerate(BEGINNINGS)]
    return np.tile(rows, len(columns)), np.concatenate(columns)


def _present(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cells = np.unique((rows << FEATURE_BITS) | columns)
    return cells >> FEATURE_BITS, cells & ((1 << FEATURE_BITS) - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _marks(toxic: np.ndarray, toxic_rows: int, other: np.ndarray, other_rows: int) -> np.ndarray:
    """Features clearly more frequent in toxic texts than in the others."""
    toxic_rate, other_rate = toxic / max(1, toxic_rows), other / max(1, other_rows)
    rate = (toxic + other) / (toxic_rows + other_rows)
    error = np.sqrt(rate * (1 - rate) * (1 / max(1, toxic_rows) + 1 / max(1, other_rows)))
    return (toxic >= 3) & (toxic_rate > LEAST_RATIO * other_rate) & (toxic_rate - other_rate > LEAST_ERRORS * error)


def fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights of ``columns`` 0, 1, ... by gradient steps on the risk above, and
    an intercept that keeps the prior.  While its second part is negative, the model has begun to
    fit the sample and steps lead back."""
    count = int(columns.max(initial=-1)) + 1
    weights = np.zeros(count + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(count + 1), np.zeros(count + 1)
    share = np.where(toxic, prior / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    for step in range(1, STEPS + 1):
        score = weights[-1] + np.bincount(rows, weights[columns], len(toxic))
        chance = _sigmoid(score)
        as_clean = np.logaddexp(0, score) * share
        if as_clean[~toxic].sum() < as_clean[toxic].sum():
            pull = np.where(toxic, chance, -chance) * share
        else:
            # The parts for toxic texts add up to a constant pull.
            pull = np.where(toxic, -1.0, chance) * share
        slope = np.append(np.bincount(columns, pull[rows], count), pull.sum()) + PENALTY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= LEARNING_RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], _intercept(np.bincount(rows, weights[columns], len(toxic))[~toxic], prior)


def _intercept(scores: np.ndarray, prior: float) -> float:
    """The intercept at which the unlabelled texts' mean chance is the prior."""
    low, high = -50.0 - scores.max(initial=0), 50.0 - scores.min(initial=0)
    for _ in range(60):
        middle = (low + high) / 2
        if len(scores) and _sigmoid(scores + middle).mean() > prior:
            high = middle
        else:
            low = middle
    return middle


def _fit_group(prior: float):
    def fitted(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        toxic = group["toxic"].to_numpy()
        if toxic.all():
            # Without other texts, everything would look toxic.
            return pa.table({"feature": pa.array([], pa.int64()), "weight": pa.array([], pa.float64())})
        found = []
        for part in text_slices(group["text"].chunk(0)):
            rows, columns = _present(*_features(part))
            found.append((rows + part.first, columns))
        rows, columns = (np.concatenate(x) for x in zip(*found))
        common = _marks(np.bincount(columns[toxic[rows]], minlength=1 << FEATURE_BITS), toxic.sum(),
                        np.bincount(columns[~toxic[rows]], minlength=1 << FEATURE_BITS), (~toxic).sum())
        rows, columns = rows[common[columns]], columns[common[columns]]
        names, columns = np.unique(columns, return_inverse=True)
        weights, intercept = fit(rows, columns, toxic, prior)
        return pa.table({"feature": pa.array([*names, -1], pa.int64()),
                         "weight": pa.array([*weights, intercept], pa.float64())})
    return fitted


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Fit the classifiers to ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Labels of 1 confirm a text as toxic.  The unlabelled texts are drawn from
    all of ``docs``, whatever their label, so that they hold the share
    ``prior`` of toxic ones.  Training takes at most ``MOST_TOXIC`` confirmed texts and
    ``MODELS * MOST_UNLABELLED`` unlabelled ones, chosen by a hash of their ids.
    ``prior`` defaults to the toxic share of the labelled rows.  Returns
    ``(features, weights, intercept)`` for each classifier that has unlabelled
    texts, or nothing when no text is confirmed.
    """
    ship_package(docs.sparkSession)
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if not 0 < prior < 1:
        return []
    turn = F.xxhash64("doc_id")
    confirmed = labels.where("toxic = 1").select("doc_id").distinct()
    chosen = stored(
        docs.select("doc_id").join(confirmed, "doc_id", "left_semi").distinct().orderBy(turn, "doc_id").limit(MOST_TOXIC)
        .select("doc_id", F.lit(True).alias("toxic"), F.explode(F.sequence(F.lit(0), F.lit(MODELS - 1))).alias("model"))
        .union(docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(turn, "doc_id").limit(MODELS * MOST_UNLABELLED)
               .select("doc_id", F.lit(False), F.pmod(F.hash("doc_id"), F.lit(MODELS)))), "training_rows")
    # At most MODELS * (MOST_TOXIC + MOST_UNLABELLED) ids: small enough to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fitted = rows.groupBy("model").applyInArrow(
        lambda key, group: _with_model(key, _fit_group(prior)(group)), "model int, feature long, weight double")
    models = {}
    for row in fitted.collect():
        models.setdefault(row.model, {})[row.feature] = row.weight
    result = []
    for _, weights in sorted(models.items()):
        intercept = weights.pop(-1)
        names = np.array(sorted(weights), dtype=np.int64)
        result.append((names, np.array([weights[n] for n in names]), intercept))
    return result


def _with_model(key: tuple, fitted: pa.Table) -> pa.Table:
    return fitted.add_column(0, "model", pa.array([key[0].as_py()] * len(fitted), pa.int32()))


def _scorer(models: list[tuple[np.ndarray, np.ndarray, float]]):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << FEATURE_BITS, dtype=bool)
        tables = []
        for names, weights, intercept in models:
            table = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
            table[names] = weights
            known[names] = True
            tables.append((table, intercept))
        for batch in batches:
            for part in text_slices(batch["text"]):
                size = part.last - part.first
                total = np.zeros(size)
                if tables:
                    rows, columns = _features(part)
                    rows, columns = _present(rows[known[columns]], columns[known[columns]])
                    for table, intercept in tables:
                        total += _sigmoid(intercept + np.bincount(rows, table[columns], size)) / len(tables)
                yield pa.RecordBatch.from_arrays(
                    [batch["record"].slice(part.first, size), pa.array(total)], ["record", "score"])
    return scores


def toxicity_scores(docs: DataFrame, models: list[tuple[np.ndarray, np.ndarray, float]]) -> DataFrame:
    """Add to ``docs`` a ``score`` from 0 to 1, higher where ``text`` is more
    likely toxic, and ``predicted``, 1 from a score of 0.3; columns of those names
    are replaced.  Only the text counts.  Null and empty texts get the score of
    a text without known words; without classifiers every score is 0."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    rows = docs.select(F.struct(*kept).alias("record"), F.col("text").cast("string").alias("text"))
    record = rows.schema["record"].dataType.simpleString()
    scored = rows.mapInArrow(_scorer(models), f"record {record}, score double")
    return scored.select("record.*", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from three quarters of ``labels``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    models = train(docs.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))))
    return toxicity_scores(docs, models).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
