"""Model inputs and result shaping: candidate predictors from the process
roles, class labels of a target, predictor selection by information gain,
confusion matrices and label helpers."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.labels import clean_label, label_ordinal
from plantflow.operators import profile as PR

# Target whose class is the water-quality regime rather than a binned measure.
REGIME_TARGET = "quality_cluster"

ROLE_RANK = {"OUT": 0, "IN": 1, "MANIPULABLE": 2}


def _role_rank(role: Column) -> Column:
    expr = None
    for name, rank in ROLE_RANK.items():
        expr = F.when(role == name, F.lit(rank)) if expr is None else expr.when(role == name, F.lit(rank))
    return expr


def candidate_predictors(roles: DataFrame) -> DataFrame:
    """Ordered candidate predictors of every target (an OUT name).

    A target belongs to the process with the largest ``process_ord`` listing
    it.  Its list: the process's IN then MANIPULABLE names, then for each
    upstream process (PROCESS_IN, in order) that process's OUT, IN and
    MANIPULABLE names; one hop only, repeats kept.
    """
    named = roles.filter(F.col("name").isNotNull())
    owner = (named.filter(F.col("role") == "OUT")
             .groupBy(F.col("name").alias("target"))
             .agg(F.max_by("process", "process_ord").alias("process")))
    own = (named.filter(F.col("role").isin("IN", "MANIPULABLE"))
           .select("process", F.struct(F.lit(0).alias("g"), F.lit(0).alias("u"),
                                       _role_rank(F.col("role")).alias("r"), F.col("ord"),
                                       F.col("name")).alias("item")))
    ups = (named.filter(F.col("role") == "PROCESS_IN")
           .select("process", F.col("ord").alias("u"), F.col("name").alias("up")))
    members = (named.filter(F.col("role").isin(*ROLE_RANK))
               .select(F.col("process").alias("up"), "role", F.col("ord").alias("o"),
                       F.col("name").alias("n")))
    upstream = (ups.join(members, "up")
                .select("process", F.struct(F.lit(1).alias("g"), F.col("u"),
                                            _role_rank(F.col("role")).alias("r"),
                                            F.col("o").alias("ord"), F.col("n").alias("name"))
                        .alias("item")))
    lists = (own.unionByName(upstream).groupBy("process")
             .agg(F.array_sort(F.collect_list("item")).alias("items")))
    empty = F.array().cast("array<string>")
    return (owner.join(lists, "process", "left")
            .select("target", "process",
                    F.coalesce(F.transform("items", lambda x: x["name"]), empty)
                    .alias("predictors")))


def model_candidates(candidates: DataFrame, columns: list[str]) -> DataFrame:
    """(target, candidate, cand_ord): each target's list without repeats,
    without the target itself and limited to columns of the analysis table."""
    pos = candidates.select("target", F.posexplode("predictors").alias("cand_ord", "candidate"))
    first = (pos.filter((F.col("candidate") != F.col("target"))
                        & F.col("candidate").isin(*columns))
             .groupBy("target", "candidate").agg(F.min("cand_ord").alias("cand_ord")))
    return first


def class_labels(rows: DataFrame, targets: list[str], bins: int, learnt_from: DataFrame | None = None) -> DataFrame:
    """(plant_id, day, target, class) of every target on the rows.

    The regime target uses the fixed COD regime rule; any other target uses
    its equal-width range label per plant, with the ranges of ``learnt_from``
    (by default of the rows themselves).
    """
    measured = [t for t in targets if t != REGIME_TARGET and t in rows.columns]
    parts = []
    if measured:
        edges = None if learnt_from is None else PR.bin_edges(PR.to_long(learnt_from, measured), bins)
        long = PR.discretize(PR.to_long(rows, measured), bins, edges=edges)
        parts.append(long.select("plant_id", "day", F.col("variable").alias("target"),
                                 F.col("label").alias("class")))
    if REGIME_TARGET in targets:
        parts.append(rows.select("plant_id", "day", F.lit(REGIME_TARGET).alias("target"),
                                 PR.regime_label(rows).alias("class")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def information_gain(days: DataFrame, targets: list[str], candidates: list[str],
                     pairs: list[tuple[str, str]]) -> DataFrame:
    """Gain in bits of each candidate's bin about the target's class.

    ``days`` has one row per plant and day: plant_id, ``classes`` (in the order
    of ``targets``) and ``bins`` (in the order of ``candidates``).  ``pairs`` are
    the (target, candidate) pairs to weigh.  Over rows where class
    and bin are both known, H(class) - H(class | bin), computed as the mutual
    information sum over the (bin, class) counts n:
    sum n/N * log2(n * N / (n_bin * n_class)).  Each day's pairs are counted
    where the day lies; only counts are shuffled.  The counts table holds at most
    bins x classes rows per (plant, target, candidate), so the marginals are
    windows over it and one aggregate finishes the sum.
    """
    places = json.dumps([{"t": targets.index(t), "c": candidates.index(c)} for t, c in pairs])
    key = ["plant_id", "t", "c"]
    cells = (days.select("plant_id", "classes", "bins",
                         F.inline(F.from_json(F.lit(places), "array<struct<t:int,c:int>>")))
             .select(*key, F.get("classes", F.col("t")).alias("class"), F.get("bins", F.col("c")).alias("bin"))
             .filter(F.col("class").isNotNull() & F.col("bin").isNotNull())
             .groupBy(*key, "bin", "class")
             .agg(F.count(F.lit(1)).cast("double").alias("n")))
    group = Window.partitionBy(*key)
    n_all = F.sum("n").over(group)
    n_bin = F.sum("n").over(Window.partitionBy(*key, "bin"))
    n_class = F.sum("n").over(Window.partitionBy(*key, "class"))
    term = F.col("n") / F.col("n_all") * F.log2(
        F.col("n") * F.col("n_all") / (F.col("n_bin") * F.col("n_class")))
    return (cells.select(*key, "n", n_all.alias("n_all"), n_bin.alias("n_bin"),
                         n_class.alias("n_class"))
            .groupBy(*key).agg(F.sum(term).alias("gain"))
            .select("plant_id", _name_at(targets, "t").alias("target"),
                    _name_at(candidates, "c").alias("candidate"), "gain"))


def _name_at(names: list[str], place: str) -> Column:
    return F.get(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col(place))


def top_predictors(gains: DataFrame, k: int) -> DataFrame:
    """The k largest gains per plant and target, ties by name.

    Gains are compared at 12 decimals so that equal gains reached through
    different floating-point paths count as ties.
    """
    w = Window.partitionBy("plant_id", "target").orderBy(F.desc(F.round("gain", 12)),
                                                         F.asc("candidate"))
    return (gains.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("plant_id", "target", F.col("candidate").alias("predictor"),
                    F.col("gain").alias("weight"), "rank"))


def confusion_matrix(scored: DataFrame, classes=PR.CLUSTERS,
                     by=("plant_id",)) -> DataFrame:
    """Rows per predicted class (``pred <class>``) with a ``true_<class>``
    count column per actual class, zero-filled; every class has a row."""
    counts = (scored.groupBy(*by, "predicted")
              .agg(*[F.count_if(F.col("actual") == c).alias(c) for c in classes]))
    grid = (scored.select(*by).distinct()
            .select(*by, F.explode(F.array(*[F.lit(c) for c in classes])).alias("predicted")))
    out = grid.join(counts, [*by, "predicted"], "left")
    return out.select(*by, F.concat(F.lit("pred "), F.col("predicted")).alias("predicted"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"true_{c}")
                        for c in classes])


def confusion_long(matrix: DataFrame, by=("plant_id",)) -> DataFrame:
    """(actual, predicted, n) cells of a wide confusion matrix, zeros kept,
    with bare class labels."""
    true_cols = [c for c in matrix.columns if c.startswith("true_")]
    cells = F.array(*[F.struct(F.lit(c[len("true_"):]).alias("actual"),
                               F.col(c).alias("n")) for c in true_cols])
    return (matrix.select(*by, F.regexp_replace("predicted", "^pred ", "").alias("predicted"),
                          F.explode(cells).alias("cell"))
            .select(*by, "cell.actual", "predicted", "cell.n"))


def leaf_summary(rules: DataFrame) -> DataFrame:
    """Per leaf, its class counts as ``label: n`` lines, largest first
    (ties by label), labels without ``count_`` or range suffixes."""
    lines = F.transform("counts", lambda c: F.struct(
        (-c["n"]).alias("neg"), clean_label(c["label"]).alias("label"), c["n"].alias("n")))
    ordered = F.array_sort(lines)
    text = F.array_join(F.transform(ordered, lambda c: F.concat(c["label"], F.lit(": "),
                                                                c["n"].cast("string"))), "\n")
    return rules.select("plant_id", "target", "leaf_id", text.alias("summary"))


def rule_conditions(rules: DataFrame) -> DataFrame:
    """Each rule's conditions in order, split into attribute and test."""
    parts = (rules.filter(F.col("condition") != "")
             .select("plant_id", "target", "leaf_id",
                     F.posexplode(F.split(F.col("condition"), " & ")).alias("p", "part")))
    return parts.select("plant_id", "target", "leaf_id", (F.col("p") + 1).alias("depth"),
                        F.substring_index("part", " ", 1).alias("attribute"),
                        F.expr("substr(part, instr(part, ' ') + 1)").alias("test"))


def rule_graph(rules: DataFrame) -> DataFrame:
    """Nodes of the tree rebuilt from its rules: each distinct prefix of a
    rule's conditions, with its parent, the edge into it and the number of
    nodes at its depth."""
    conds = F.when(F.col("condition") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("condition"), " & "))
    prefixes = (rules.select("plant_id", "target", conds.alias("conds"))
                .select("plant_id", "target", "conds",
                        F.explode(F.sequence(F.lit(0), F.size("conds"))).alias("len"))
                .select("plant_id", "target", F.slice("conds", 1, F.col("len")).alias("node_path"))
                .distinct())
    depth = F.size("node_path")
    nodes = prefixes.select(
        "plant_id", "target", "node_path", depth.alias("depth"),
        F.when(depth > 0, F.slice("node_path", 1, depth - 1)).alias("parent_path"),
        F.when(depth > 0, F.element_at("node_path", depth)).alias("edge"))
    per_depth = nodes.groupBy("plant_id", "target", "depth").agg(
        F.count(F.lit(1)).alias("n_at_depth"))
    return nodes.join(per_depth, ["plant_id", "target", "depth"]).select(
        "plant_id", "target", "node_path", "depth", "parent_path", "edge", "n_at_depth")


def daily_error(scores: DataFrame) -> DataFrame:
    """Actual and predicted class ordinals per plant day and their distance.

    Scores may hold several rows per day; the first non-null label of each
    in row order (``row_ord`` when present, else one row per day) counts.
    """
    if "row_ord" in scores.columns:
        agg = [F.min_by("actual", F.when(F.col("actual").isNotNull(), F.col("row_ord"))).alias("actual"),
               F.min_by("predicted", F.when(F.col("predicted").isNotNull(), F.col("row_ord")))
               .alias("predicted")]
        scores = scores.groupBy("target", "plant_id", "day").agg(*agg)
    a = label_ordinal(F.col("actual"))
    p = label_ordinal(F.col("predicted"))
    return scores.select("target", "plant_id", "day", a.alias("actual_ord"),
                         p.alias("predicted_ord"), F.abs(a - p).alias("error"))
