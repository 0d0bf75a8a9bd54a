"""Mixing sources to target weights with hash thresholds.

Every document has a fixed random hash.  Word counts are summed by source and
hash bucket; the bucket in which a source's budget runs out is split into finer
buckets until it holds one hash value.  Documents below the threshold are in
the mix.  Nothing is sorted, and a smaller budget takes a subset of a larger
one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
HASH_BITS = 60
LEVEL_BITS = 12


def _targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Share all words by weight; a source stops at ``most`` times its size and
    the excess goes to the others by weight."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight.cast("double")), "sources")
    limit = F.col("source_size") * float(most)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, before = 0.0, None
    while unit != before:
        full = F.col("weight") * unit > limit
        taken, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, unit = unit, (total - taken) / open_weight if open_weight else unit
    return sources.withColumn("target", F.least(F.col("weight") * unit, limit))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, the hash ``edge`` below which
    one more copy is taken, and the words left for the hashes from ``edge`` to
    ``edge_end``, which together hold ``edge_size`` words."""
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole).select(
        "source", "source_size", "target", "whole", F.lit(0).cast("long").alias("edge"),
        (budget - F.col("whole") * F.col("source_size")).alias("left"),
        F.col("source_size").alias("edge_size"))
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        above = shift + LEVEL_BITS
        inside = sizes.alias("d").join(
            state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
            & (F.shiftright("d.hash", above) == F.shiftright("s.edge", above)))
        histogram = inside.groupBy("s.source", F.shiftright("d.hash", shift).alias("bucket")).agg(
            F.sum("d.size").alias("words"), F.first("s.left").alias("left"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that the budget does not cover; buckets without words are covered.
        found = (histogram.withColumn("upto", upto).where("upto > left")
                 .groupBy("source").agg(F.min_by(F.struct("bucket", "words", "upto"), "bucket").alias("cut")))
        state = stored(state.alias("s").join(found.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left")
                       .select("s.source", "source_size", "target", "whole",
                               F.coalesce(F.shiftleft("cut.bucket", shift), "edge").alias("edge"),
                               F.coalesce(F.col("left") - F.col("cut.upto") + F.col("cut.words"), "left").alias("left"),
                               F.coalesce("cut.words", "edge_size").alias("edge_size")), "thresholds")
    return state


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
            seed: int = 1, whole_documents: bool = False) -> DataFrame:
    """Decide how many words of each document ``(doc_id, text, source)`` a mix takes.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total number of words; none gets more than ``most_repeats`` times what
    it has.  Returns the columns of ``docs`` with ``size`` (words),
    ``source_size``, ``target`` (the source's words in the mix) and ``taken``
    (the document's words in the mix, repeats counted) in place of columns of
    those names.  The document on a source's threshold is taken in part, so the
    budget is met to the word; documents with one hash, such as repeated rows,
    share that part by size.  With ``whole_documents`` they are taken whole or
    not at all, whichever comes nearer to the budget.  Null, empty and blank texts have size 0.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    code = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))),
                                64 - HASH_BITS)
    measured = docs.select(F.struct(*kept).alias("record"), F.col("source"), size.alias("size"), code.alias("hash"))
    sizes = stored(measured.select("source", "size", "hash"), "sizes")
    limits = _thresholds(sizes, _targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, most_repeats))
    on_edge = F.floor(F.col("size") * F.col("left") / F.greatest("edge_size", F.lit(1)))
    if whole_documents:
        on_edge = F.when(2 * F.col("left") >= F.col("edge_size"), F.col("size")).otherwise(0)
    part = (F.when(F.col("hash") < F.col("edge"), F.col("size"))
            .when(F.col("hash") > F.col("edge"), F.lit(0))
            .otherwise(on_edge))
    return (measured.alias("d").join(limits.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("record.*", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + part).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mixture` takes it, with
    the columns of ``docs``.  A copy taken in part holds the text's first words.
    Documents without words cost nothing and stay once."""
    mixed = mixture(docs, **options)
    part = F.col("taken") % F.greatest("size", F.lit(1))
    pieces = F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                     F.lit(1), part.cast("int"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    cut = (F.col("copy") == copies) & (part > 0)
    repeated = mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    text = F.when(cut, F.array_join(pieces, "")).otherwise(F.col("text"))
    return repeated.withColumn("text", text).select(*docs.columns)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from every row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixture(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
