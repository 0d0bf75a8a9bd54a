"""Class labels of the models: cleaning, ordinals and bin labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(c: Column) -> Column:
    """Label without decoration.

    Removes a leading ``average(`` with its closing ``)``, a leading
    ``count_`` and a trailing `` [...]`` range suffix; nothing else changes.
    """
    unwrapped = F.when(c.rlike(r"^average\(.*\)$"),
                       F.regexp_extract(c, r"^average\((.*)\)$", 1)).otherwise(c)
    no_count = F.regexp_replace(unwrapped, r"^count_", "")
    return F.regexp_replace(no_count, r" \[[^\]]*\]$", "")


def label_ordinal(c: Column) -> Column:
    """Position of a class label: ``cluster_N`` gives N, ``rangeN...`` gives N."""
    cluster = F.regexp_extract(c, r"^cluster_([0-9]+)$", 1)
    rng = F.regexp_extract(c, r"^range([0-9]+)", 1)
    return (F.when(cluster != "", cluster.try_cast("int"))
            .when(rng != "", rng.try_cast("int")))

