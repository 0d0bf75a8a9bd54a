"""Near-duplicate documents by min-max hashing of five-word shingles.

Every permutation of the shingle hashes gives two signature values, its
minimum and its maximum, so a signature of 128 values costs 64 permutations.
Four values form a band; documents that agree in a band meet in a bucket.
Inside a bucket the signatures estimate the similarity, and the full shingle
sets decide.  A pair at the threshold shares no band with a probability of
about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.components import connected_components
from plantflow.llm.storage import stored
from plantflow.llm.text_arrays import mix, random_words, shingle_sets, text_slices
from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

PERMUTATIONS = 64
BAND_VALUES = 4
SIMILAR_PERCENT = 75
# Four standard errors of the estimate below the threshold.
_LEAST_AGREEING = int(2 * PERMUTATIONS * 0.6)
# Rows of a bucket that one task compares with as many others.
BLOCK_ROWS = 256

_FACTORS = random_words(21, PERMUTATIONS)[:, None] | np.uint64(1)
_OFFSETS = random_words(22, PERMUTATIONS)[:, None]
_BAND_FACTORS = random_words(23, BAND_VALUES) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the set under every permutation, alternating."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for first in range(0, len(shingles), 1024):
        values = shingles[None, first:first + 1024] * _FACTORS + _OFFSETS
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def _set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set."""
    again = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    return shingles.sum(dtype=np.uint64).tobytes() + again.sum(dtype=np.uint64).tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"]):
            sets = shingle_sets(part)
            values = np.stack([signature(s) for s in sets]).reshape(len(sets), -1, BAND_VALUES)
            bands = mix((values * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(part.first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1], bands.ravel()),
            ], ["doc_id", "n_shingles", "set_key", "bands"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each comparison that a document takes part in, with its set."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            for row, shingles in enumerate(shingle_sets(part), part.first):
                if _set_key(shingles) != batch["set_key"][row].as_py():
                    continue
                groups = batch["groups"][row].values
                count = len(groups)
                yield pa.RecordBatch.from_arrays([
                    groups.field("group"), groups.field("side"),
                    pa.array([batch["doc_id"][row].as_py()] * count, pa.int64()),
                    pa.array([shingles.tobytes()] * count, pa.binary()),
                    pa.array([(signature(shingles) & np.uint64(0xFFFF)).astype(np.uint16).tobytes()] * count,
                             pa.binary()),
                ], ["group", "side", "doc_id", "shingles", "signature"])


def _links(group: pa.Table) -> pa.Table:
    """Links that join the group's documents: pairs already joined by other
    links are skipped, all others are compared."""
    ids = group["doc_id"].to_numpy()
    sides = group["side"].to_numpy()
    sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in group["shingles"]]
    signatures = np.stack([np.frombuffer(s.as_py(), dtype=np.uint16) for s in group["signature"]])
    joined = np.arange(len(ids))
    found = []
    # Rows that repeat a document take part once.
    rows = np.sort(list({(name, _set_key(s)): row for row, (name, s) in enumerate(zip(ids.tolist(), sets))}.values()))
    for place, i in enumerate(rows[:-1], 1):
        rest = rows[place:]
        # Both sides differ in a pair of blocks; a block against itself has side 0 only.
        rest = rest[(sides[rest] != sides[i]) | (sides.max() == 0)]
        rest = rest[joined[rest] != joined[i]]
        rest = rest[(signatures[rest] == signatures[i]).sum(axis=1) >= _LEAST_AGREEING]
        for j in rest:
            if joined[i] == joined[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= SIMILAR_PERCENT * (len(sets[i]) + len(sets[j]) - common):
                joined[joined == joined[j]] = joined[i]
                found.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents ``(doc_id, text)`` whose shingle sets have a Jaccard
    similarity of 0.75 or more, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept`` with one row per input
    row.  ``component_id`` is the smallest doc_id of the group, and ``kept``
    marks that document.  Null, empty and blank texts have no shingles and stay
    alone.  A row without doc_id is linked with nothing: its component is null
    and it is kept.  Rows that repeat a doc_id count as one document with
    several texts.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>"),
                      "sketches")
    usable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "shingle_sets")
    slots = (usable.join(sets.withColumnRenamed("first_id", "doc_id"), ["set_key", "doc_id"])
             # A document that met itself in a bucket would cancel itself in the XOR below.
             .dropDuplicates(["set_key", "doc_id"])
             .select("doc_id", "set_key", F.posexplode("bands").alias("band", "value"))
             .select("doc_id", "set_key", F.xxhash64("band", "value").alias("bucket")))
    buckets = (slots.groupBy("bucket")
               .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id", "set_key")).alias("who"))
               .where("size > 1")
               # The same documents often meet in many bands; comparing them once is enough.
               .groupBy("size", "who").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks")))
    # A large bucket is cut into blocks, and every pair of blocks is a group of its own.
    groups = (slots.join(buckets, "bucket")
              .withColumn("block", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks")))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .select("doc_id", "set_key", F.struct(
                  F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                  (F.col("block") > F.col("other")).cast("int").alias("side")).alias("group"))
              .groupBy("doc_id", "set_key").agg(F.collect_list("group").alias("groups")))
    members = docs.join(groups, "doc_id").mapInArrow(
        _members, "group long, side int, doc_id long, shingles binary, signature binary")
    links = members.groupBy("group").applyInArrow(_links, "a long, b long")
    # Texts that share an id are one document.
    same_id = usable.join(sets, "set_key").where("doc_id <> first_id").select("doc_id", "first_id")
    repeated = usable.groupBy("doc_id").agg(F.count_distinct("set_key").alias("texts")).where("texts > 1")
    links = links.union(same_id.join(repeated, "doc_id", "left_semi"))
    components = connected_components(links)
    named = sets.join(components, sets.first_id == components.node, "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    return (sketches.join(named, (sketches.set_key == named.set_key) & (sketches.n_shingles > 0), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
