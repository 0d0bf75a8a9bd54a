"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before it kept, with the columns of
the ``documents`` table, and the folder of the input tables for what else it
needs.  ``run`` writes every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.decontamination import benchmark_leaks
from plantflow.llm.mixture import mixed_documents
from plantflow.llm.near_duplicates import near_duplicates
from plantflow.llm.shards import shuffled_shards
from plantflow.llm.storage import stored
from plantflow.llm.toxicity import toxicity_scores, train
from plantflow.sources.tables import read_table

SHARDS = 8


# Columns that the stages read; others travel under neutral names, so that no
# operator takes one for its own.
READ = ("doc_id", "text", "source")


def _neutral(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.col(f"`{c}`").alias(c if c in READ else f"column_{i}") for i, c in enumerate(docs.columns)])


def _like(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept`` with the columns and names of ``docs``."""
    return kept.select(*[F.col(c if c in READ else f"column_{i}").alias(c) for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifiers do not reject."""
    models = train(docs, read_table(spark, sf_dir, "labels"))
    return _like(toxicity_scores(_neutral(docs), models).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the
    smallest doc_id, and one row of it.  Documents without an id stay."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"),
                      "repeated_ids")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    leaks = benchmark_leaks(_neutral(docs), read_table(spark, sf_dir, "benchmark"))
    return _like(leaks.where(F.size("leaks") == 0), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken several times is repeated, and none is cut."""
    return _like(mixed_documents(_neutral(docs), whole_documents=True), docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its place there, in random order."""
    return shuffled_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
