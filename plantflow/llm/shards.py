"""Training shards in random order, by a two-pass external shuffle.

The first pass scatters the documents by a seeded hash into buckets that fit
in memory.  The second puts every bucket into random order (Spark's
``shuffle`` draws a Fisher-Yates permutation) and deals its rows out in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.sources.tables import read_table

BUCKET_BYTES = 16 << 20
# Buckets whose running row counts one task adds up.
RUN_BUCKETS = 1024


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal the documents ``(doc_id, text)`` into ``shards`` shards in random order.

    Returns the columns of ``docs`` with ``shard`` (0 to shards - 1) and
    ``slot`` (the place in the shard, gapless from 0) in place of columns of
    those names.  Shards differ by one row at most.  Null and empty texts and
    null ids are dealt out like all others.  The order follows from the rows,
    the seed and the number of buckets; rows equal in doc_id and text are
    interchangeable.
    """
    record = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = total // bucket_bytes + 1
    mark = F.xxhash64(F.lit(seed), "doc_id", text)
    scattered = (docs.select(mark.alias("mark"), F.struct(*record).alias("record"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "mark"), F.lit(buckets)))
                 .repartition(buckets, "bucket"))
    # Sorting first makes the random order the same when a task runs again.
    gathered = (scattered.groupBy("bucket").agg(F.collect_list(F.struct("mark", "record")).alias("rows"))
                .withColumn("rows", F.array_sort("rows", lambda a, b: F.when(a.mark < b.mark, -1)
                                                 .when(a.mark > b.mark, 1).otherwise(0)))
                .sortWithinPartitions("bucket"))
    ordered = stored(gathered.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
                     .select("bucket", "place", "row.record"), "shuffled")
    position = F.col("before") + F.col("place")
    # Stored, its size is known, and the documents need not move for the join.
    before = stored(_rows_before(ordered), "bucket_rows")
    return (ordered.join(before, "bucket")
            .select("record.*", (position % shards).cast("int").alias("shard"),
                    F.floor(position / shards).alias("slot")))


def _rows_before(ordered: DataFrame) -> DataFrame:
    """Rows in all earlier buckets, by running sums inside and over runs of buckets."""
    sizes = (ordered.groupBy("bucket").agg(F.count("*").alias("rows"))
             .withColumn("run", F.floor(F.col("bucket") / RUN_BUCKETS)))
    runs = (sizes.groupBy("run").agg(F.sum("rows").alias("run_rows"))
            .withColumn("run_before", F.sum("run_rows").over(Window.orderBy("run")) - F.col("run_rows")))
    inside = F.sum("rows").over(Window.partitionBy("run").orderBy("bucket")) - F.col("rows")
    return sizes.withColumn("inside", inside).join(runs, "run").select(
        "bucket", (F.col("run_before") + F.col("inside")).alias("before"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded documents as ``shard=<n>`` folders; the rows of a file are in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every row of ``documents`` lies in eight shards of equal row counts,
    with the size and checksum of its text."""
    sharded = shuffled_shards(read_table(spark, root, "documents").select("doc_id", "text"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
