"""Jaccard join of documents by token-combination prefixes.

A document's tokens are its five-word shingles, ordered from rare to frequent.  Two
similar sets differ in few tokens, so a short prefix of each holds common ones.  A
rare token is a signature by itself.  Frequent tokens would join too many documents,
so the prefix is extended and their combinations of two or three are the signatures.
Documents that share a signature are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.components import connected_components
from plantflow.llm.storage import stored
from plantflow.llm.text_arrays import mix, random_words, shingle_sets, text_slices
from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

SIMILAR_PERCENT = 80
# Tokens are counted by the first bits of their hash, in blocks of slots.
SLOT_BITS = 22
BLOCK_SLOTS = 1 << 14
MOST_COUNTED = np.iinfo(np.uint16).max
# Above the average slot by so many standard deviations, a token counts as frequent, and
# beyond that many times the average as very frequent.
FREQUENT_DEVIATIONS = 6
VERY_FREQUENT = 64
# Rows of a block that one task adds up at once.
ADDED_ROWS = 64
_PLACES = random_words(31, 3) | np.uint64(1)
_LEVELS = random_words(32, 64)
# Signatures are joined in so many parts, one after the other, so that their rows take less disk at once.
SIGNATURE_PARTS = 3
# Ratio of the set sizes that a band spans, and bands between a set and the largest similar one.
BAND = 1.04
BANDS = 6
# Tokens that two similar sets share at least.
_COMMON = f"(({SIMILAR_PERCENT} * ({{}} + {{}}) + {SIMILAR_PERCENT + 99}) DIV {SIMILAR_PERCENT + 100})"


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for part in text_slices(batch["text"]):
            counts += np.bincount(_slots(np.concatenate(shingle_sets(part))), minlength=len(counts))
    blocks = np.minimum(counts, MOST_COUNTED).astype(np.uint16).reshape(-1, BLOCK_SLOTS)
    used = np.flatnonzero(blocks.any(axis=1))
    salt = int(counts.sum()) % ADDED_ROWS
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([salt] * len(used), pa.int64()),
                                      pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "salt", "counts"])


def _added(group: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK_SLOTS, np.int64)
    for counts in group["counts"]:
        total += np.frombuffer(counts.as_py(), np.uint16)
    total = np.minimum(total, MOST_COUNTED).astype(np.uint16).tobytes()
    return pa.table({"block": group["block"][:1], "salt": pa.array([0], pa.int64()), "counts": pa.array([total], pa.binary())})


def token_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold the tokens of each slot, up to 65,535."""
    schema = "block long, salt long, counts binary"
    parts = docs.select("text").mapInArrow(_slot_counts, schema)
    sums = parts.groupBy("block", "salt").applyInArrow(_added, schema).groupBy("block").applyInArrow(_added, schema)
    counts = np.zeros((1 << SLOT_BITS) // BLOCK_SLOTS * BLOCK_SLOTS, np.uint16).reshape(-1, BLOCK_SLOTS)
    for row in sums.toLocalIterator():
        counts[row.block] = np.frombuffer(row.counts, np.uint16)
    return counts.ravel()


def signatures(tokens: np.ndarray, counts: np.ndarray, limits: tuple[float, float]) -> tuple[np.ndarray, np.ndarray, int]:
    """Signatures of a set of sorted distinct tokens, the need of each, and the number of rare tokens.

    The need is the number of tokens, plus one, that may be missing from another set
    before the prefix up to this signature can be without a common one.  Sets
    of similar size count as one level and use the same groups of frequent tokens.
    """
    size = len(tokens)
    if not size:
        return tokens, np.zeros(0, np.int32), 0
    least = -(-SIMILAR_PERCENT * size // 100)
    slots = counts[_slots(tokens)]
    order = np.lexsort((tokens, slots))
    tokens, slots = tokens[order], slots[order]
    taken = 1 + (slots > limits[0]).astype(np.int64) + (slots > limits[1])
    # Equal sets meet in this one, however few tokens they have.
    found, needs = [mix(tokens.sum(keepdims=True, dtype=np.uint64) ^ _LEVELS[:1])], [np.ones(1, np.int64)]
    for level in {size.bit_length(), least.bit_length()}:
        groups = tokens % np.uint64(max(1, (1 << level) // 32))
        useful = taken == 1
        for k in (2, 3):
            # The first tokens of a group give no combination yet.
            at = np.flatnonzero(taken == k)
            by_group = at[np.argsort(groups[at], kind="stable")]
            of_group = groups[by_group]
            rank = np.arange(len(at)) - np.searchsorted(of_group, of_group)
            useful[by_group[rank >= k - 1]] = True
        need = np.cumsum(useful)
        end = int(np.searchsorted(need, size - least + 1)) + 1
        alone = np.flatnonzero(taken[:end] == 1)
        found.append(mix(tokens[alone] ^ _LEVELS[level]))
        needs.append(need[alone])
        for k in (2, 3):
            at = np.flatnonzero(taken[:end] == k)
            members: dict[int, list[int]] = {}
            for group, place in zip(groups[at].tolist(), at.tolist()):
                members.setdefault(group, []).append(place)
            chosen = [c for group in members.values() for c in combinations(group, k)]
            if chosen:
                places = np.array(chosen)
                found.append(mix((tokens[places] * _PLACES[:k]).sum(axis=1, dtype=np.uint64) ^ _LEVELS[level]))
                needs.append(need[places[:, -1]])
    return np.concatenate(found), np.concatenate(needs), int((taken == 1).sum())


_SIGNED = "doc_id long, size long, unusual long, signatures array<struct<signature: long, need: int>>"


def _signed(counts):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = counts.value
        average = slots.mean()
        limits = average + FREQUENT_DEVIATIONS * max(1.0, average) ** 0.5, VERY_FREQUENT * max(1.0, average)
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(part)
                found, needs, unusual = zip(*(signatures(tokens, slots, limits) for tokens in sets))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                                    pa.array(np.concatenate(needs).astype(np.int32))], ["signature", "need"])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(part.first, len(sets)), pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(unusual, pa.int64()), pa.ListArray.from_arrays(ends, pairs)], ["doc_id", "size", "unusual", "signatures"])
    return sign


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of union and intersection of the texts' sets; a pair is similar if their ratio says so."""
    for batch in batches:
        for part in text_slices(batch["a_text"]):
            firsts, last_text, tokens = shingle_sets(part), None, None
            common, either = [], []
            for own, text in zip(firsts, batch["b_text"].slice(part.first, len(firsts))):
                if not text.equals(last_text) if last_text is not None else True:
                    last_text, tokens = text, shingle_sets(next(text_slices(pa.array([text.as_py()], pa.string()))))[0]
                both = len(np.intersect1d(own, tokens, assume_unique=True))
                common.append(both)
                either.append(len(own) + len(tokens) - both)
            yield pa.RecordBatch.from_arrays([
                batch["a"].slice(part.first, len(firsts)), batch["b"].slice(part.first, len(firsts)),
                pa.array(common, pa.int64()), pa.array(either, pa.int64())], ["a", "b", "common", "either"])


def _compare(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b, distance, similar`` for the given pairs of ids."""
    texts = docs.where("doc_id IS NOT NULL")
    found = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
             .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
             .select("a", "a_text", "b", "b_text").mapInArrow(_compared, "a long, b long, common long, either long"))
    return stored(found.groupBy("a", "b").agg(
        F.min(F.expr("1 - common / either")).alias("distance"),
        F.max(F.expr(f"100 * common >= {SIMILAR_PERCENT} * either")).alias("similar")), "compared")


def _unlinked_pairs(rows: DataFrame) -> DataFrame:
    """``a, b`` for the documents of a signature that are in different groups and may be similar.

    Sets of about the same size must share more tokens than a small and a large
    one, so they need a signature earlier in the prefix.  Rows are joined by the
    size bands of both documents, and only where the signature is early enough.
    """
    rows = rows.withColumn("band", F.floor(F.log("size") / F.log(F.lit(BAND))))
    enough = f"need <= size + 1 - {_COMMON.format('size', 'CAST(power({}, {}) AS long) - 1')}"
    smaller = rows.withColumn("larger_band", F.explode(F.expr(f"sequence(band, band + {BANDS})"))).where(enough.format(BAND, "larger_band"))
    larger = rows.withColumn("smaller_band", F.explode(F.expr(f"sequence(band - {BANDS}, band)"))).where(enough.format(BAND, "smaller_band"))
    larger = larger.select("signature", F.col("smaller_band").alias("band"), F.col("band").alias("larger_band"),
                           *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "distance", "size", "need")))
    common = _COMMON.format("size", "other_size")
    return (smaller.hint("merge").join(larger, ["signature", "band", "larger_band"])
            .where(f"component <> other_component AND (doc_id < other_doc_id OR band < larger_band) "
                   f"AND need <= size + 1 - {common} AND other_need <= other_size + 1 - {common} "
                   f"AND abs(distance - other_distance) <= {1 - SIMILAR_PERCENT / 100 + 1e-9}")
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())


def _members(rows: DataFrame) -> DataFrame:
    """The rows of signatures that several documents have, with the ``first``, ``last`` and
    ``usual`` document of the signature; the usual one has the fewest rare tokens."""
    shared = (rows.groupBy("signature").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("members"))
              .where("first < last"))
    members = stored(rows.join(shared, "signature"), "signature_members")
    usual = members.groupBy("signature").agg(F.min(F.struct("unusual", "doc_id"))["doc_id"].alias("usual"))
    return stored(members.join(usual, "signature"), "signature_members")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group the documents ``(doc_id, text)`` whose sets of five-word shingles have a
    Jaccard similarity of 0.8 or more, directly or through others.

    Returns ``doc_id, n_shingles, component_id`` with one row per input row;
    ``component_id`` is the smallest doc_id of the group.  Null, empty and blank
    texts have no shingles and stay alone, and a row without doc_id has no
    component.  Repeated rows count once, and a doc_id with several texts is one
    document.  Other columns are ignored.

    All documents of a signature are first compared with the one that has the
    fewest rare tokens and with two others.  Pairs that this leaves in different
    groups are compared one by one, unless sizes or distances rule them out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = spark.sparkContext.broadcast(token_frequencies(docs))
    signed = stored(docs.mapInArrow(_signed(counts), _SIGNED), "signed_documents")
    rows = signed.where("doc_id IS NOT NULL").select("doc_id", "size", "unusual", F.inline("signatures"))
    members = reduce(DataFrame.union, (_members(rows.where(F.pmod("signature", F.lit(SIGNATURE_PARTS)) == part))
                                       for part in range(SIGNATURE_PARTS)))
    pairs = (members.select("doc_id", F.explode(F.array("usual", "first", "last")).alias("other")).where("doc_id <> other")
             .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
    compared = _compare(docs, pairs)
    links = compared.where("similar").select("a", "b")
    groups = stored(connected_components(links), "document_groups")
    grouped = (members.where("members > 3").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    several = grouped.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    distances = compared.select("a", "b", "distance")
    unlinked = (grouped.join(several, "signature", "left_semi")
                .withColumn("a", F.least("doc_id", "usual")).withColumn("b", F.greatest("doc_id", "usual"))
                .join(distances, ["a", "b"], "left").withColumn("distance", F.coalesce("distance", F.lit(0.0)))
                .select("signature", "doc_id", "component", "distance", "size", "need"))
    rest = stored(_unlinked_pairs(stored(unlinked, "unlinked")).join(compared, ["a", "b"], "left_anti"), "unlinked_pairs")
    if not rest.isEmpty():
        groups = connected_components(links.union(_compare(docs, rest).where("similar").select("a", "b")))
    return (signed.join(groups, signed.doc_id == groups.node, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents in the ``documents`` table."""
    return similar_documents(read_table(spark, root, "documents"))
