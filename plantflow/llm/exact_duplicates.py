"""Exact duplicates through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A delivery of documents
is joined against it with a sort-merge anti-join that moves only the delivery,
and the digests that are new are appended.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.sources.tables import fresh_path, read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case, as 32 bytes; null counts as empty."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int) -> DataFrame:
    """The digest index stored at ``path``, registered as ``table``; a new
    folder gives an empty index.  ``buckets`` must stay what it was at first.
    Joins leave the index where it is if it has as many buckets as the session
    has shuffle partitions."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def add_delivery(spark: SparkSession, table: str, digests: DataFrame, buckets: int) -> None:
    """Append to the index the digests of a delivery ``(doc_id, digest)`` that it
    lacks, each with the delivery's largest doc_id.  Repeating a delivery adds
    nothing."""
    best = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    new = best.join(spark.table(table).select("digest").hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").write.insertInto(table)


def exact_duplicates(docs: DataFrame, deliveries: int = 2) -> DataFrame:
    """Find the documents ``(doc_id, text)`` whose texts are equal but for the
    case of A-Z; the one with the largest doc_id stays.

    The documents reach a fresh index in ``deliveries`` parts, largest ids
    first, so that a text's first entry is the one that stays.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per input
    row.  Null texts count as empty, and so are copies of each other.  Rows
    without doc_id come last: they are kept, with a null keep_id, only where no
    copy has an id.  Rows that repeat both doc_id and text share one fate.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
                     "digests")
    path = fresh_path(spark, "digest_index")
    table = "digest_index_" + path.rsplit("/", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    open_index(spark, table, path, buckets)
    shares = [part / deliveries for part in range(1, deliveries)]
    cuts = digests.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)))).first()[0] or []
    upper = None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        part = digests if cut is None else digests.where(F.col("doc_id") > cut)
        if upper is not None:
            part = part.where(F.col("doc_id").isNull() | (F.col("doc_id") <= upper))
        add_delivery(spark, table, part, buckets)
        upper = cut
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(spark.table(table).join(sizes, "digest"), "digest_groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_duplicates(read_table(spark, root, "documents"))
