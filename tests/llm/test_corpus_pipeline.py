"""The corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from plantflow.llm.private_data import pseudonymised


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean, toxic, leaked, copied, blank and repeated documents, with columns named like the operators' own."""
    rng = random.Random(9)
    root = str(tmp_path_factory.mktemp("corpus"))
    item = [f"q{i}" for i in range(30)]
    rows, labels = [], []
    for i in range(400):
        words = [f"w{rng.randrange(3000)}" for _ in range(120)]
        if i < 80:
            # Stand-ins for toxic words.
            words[::6] = [rng.choice(["vile", "awful", "hateful"]) for _ in words[::6]]
        elif 160 <= i < 170:
            words[40:40] = item
        labels.append((i, int(i < 80)))
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, rows[200 + i][1] + " end") for i in range(20)] + [rows[300], (2000, None), (2001, ""), (None, "no id here")]
    extra = "doc_id long, text string, source string, score double, size string, copy int, predicted string, `column_1` int"
    docs = spark.createDataFrame([(i, t, "ab"[(i or 0) % 2], 0.5, "s", 7, "p", 3) for i, t in rows], extra)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_drop_what_they_should_and_keep_columns(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    first = docs
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns[:len(first.columns)] == first.columns
        values = docs.select("score", "size", "copy", "predicted", "column_1").distinct().collect()
        assert [tuple(r) for r in values] == [(0.5, "s", 7, "p", 3)]
    assert not set(range(80)) & set(kept["toxicity"]) and set(range(80, 400)) <= set(kept["toxicity"])
    assert sorted(i for i in kept["near_duplicates"] if i is not None) == [*range(80, 400), 2000, 2001]
    assert set(range(80, 400)) - set(kept["decontamination"]) == set(range(160, 170))
    assert sorted(map(str, kept["mixture"])) == sorted(map(str, kept["shards"]))


def test_stages_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.count() == 0


def test_tiny_tables_are_not_all_toxic(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IN (3, 2000, 2001)")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()} >= {2000, 2001}


def test_no_column_gives_private_values_away(spark):
    # A card number made up for the test.
    docs = spark.createDataFrame([("4111 1111 1111 1111", "x", "y")], "text string, __found string, found string")
    row = pseudonymised(docs, "key").first()
    assert (row["__found"], row["found"], row.n_private) == ("x", "y", 1) and "4111 1111 1111 1111" not in row
