"""Water-quality regimes: k-means per plant over its daily indicator vectors.

Each plant is clustered on its own, so the fit runs as a grouped
``applyInPandas``: all plants train in parallel in one stage.  A plant's group
holds at most one row per day of the analysed period, so its size is bounded
by the calendar, not by the volume of raw data behind the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from plantflow.runtime import ship_package


def _lloyd(x: np.ndarray, centers: np.ndarray, max_iter: int = 300):
    """Lloyd iterations until the assignment is stable; empty clusters are
    re-seeded with the point farthest from its center."""
    k = len(centers)
    labels = None
    for _ in range(max_iter):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        for j in range(k):
            if not np.any(new == j):
                far = d[np.arange(len(x)), new].argmax()
                new[far] = j
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        centers = np.array([x[labels == j].mean(axis=0) for j in range(k)])
    inertia = float(((x - centers[labels]) ** 2).sum())
    return labels, centers, inertia


def _plus_plus(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding over distinct points."""
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(axis=2), axis=1)
        total = d.sum()
        if total <= 0:
            break
        centers.append(x[rng.choice(len(x), p=d / total)])
    return np.array(centers)


def kmeans(x: np.ndarray, k: int, seed: int = 7, restarts: int = 10) -> np.ndarray:
    """Labels 0..k'-1 (k' = min(k, distinct points)) numbered by ascending
    mean of the centroid's coordinates; best of ``restarts`` seedings."""
    distinct = np.unique(x, axis=0)
    k = min(k, len(distinct))
    if k <= 1:
        return np.zeros(len(x), dtype=int)
    rng = np.random.default_rng(seed)
    best = None
    for _ in range(restarts):
        seeds = _plus_plus(distinct, k, rng)
        if len(seeds) < k:
            continue
        labels, centers, inertia = _lloyd(x, seeds)
        if best is None or inertia < best[2] - 1e-12:
            best = (labels, centers, inertia)
    labels, centers, _ = best
    order = np.argsort(centers.mean(axis=1), kind="stable")
    rank = np.empty(k, dtype=int)
    rank[order] = np.arange(k)
    return rank[labels]


def cluster_days(vectors: DataFrame, features: list[str], k: int = 4,
                 by: str = "plant_id") -> DataFrame:
    """Label every complete vector ``cluster_0..`` per plant.

    ``vectors`` has ``by``, ``day`` and the ``features``; rows with a NULL
    feature get no label and no row.
    """
    ship_package(vectors.sparkSession)
    complete = vectors.select(by, "day", *features).na.drop(subset=features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable")
        labels = kmeans(pdf[features].to_numpy(dtype=float), k)
        return pd.DataFrame({by: pdf[by].to_numpy(), "day": pdf["day"].to_numpy(),
                             "cluster": [f"cluster_{i}" for i in labels]})

    schema = f"{by} bigint, day date, cluster string"
    return complete.groupBy(by).applyInPandas(fit, schema)


def recovered(labels: pd.Series, groups: pd.Series) -> bool:
    """Whether two labelings are the same partition of the rows."""
    pairs = pd.DataFrame({"a": labels.to_numpy(), "b": groups.to_numpy()}).drop_duplicates()
    return pairs["a"].is_unique and pairs["b"].is_unique

