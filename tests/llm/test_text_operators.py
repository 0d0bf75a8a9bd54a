"""Text operators against plain Python versions, on small made-up rows and the shared tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantflow.llm import decontamination
from plantflow.llm.decontamination import benchmark_leaks
from plantflow.llm.exact_duplicates import add_delivery, exact_duplicates, open_index, text_digest
from plantflow.llm.mixture import mixed_documents, mixture
from plantflow.llm.near_duplicates import near_duplicates
from plantflow.llm.page_language import page_languages, text_model
from plantflow.llm.private_data import pseudonymised
from plantflow.llm.repeated_passages import without_repeated_passages
from plantflow.llm.shards import shuffled_shards
from plantflow.llm.tokens import token_counts
from plantflow.llm.toxicity import document_toxicity, toxicity_scores
from plantflow.sources.tables import fresh_path

WORD = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="session")
def data_root():
    return lambda size: os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: copies, near copies, ties, blanks, nulls, a long text, clashing columns."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [None, "", " \n\t", "one two", "One  TWO", " ".join(base), " ".join(base).upper(), "é" * 150 + " end"]
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randrange(1, 6)):
            near[rng.randrange(len(near))] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(near))
    texts.append(" ".join(f"w{rng.randrange(3000)}" for _ in range(60_000)))
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, score string")


def test_near_duplicates_match_all_pairs(odd_docs):
    rows = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    sets = {}
    for row in odd_docs.collect():
        w = words(row.text)
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_near_duplicates_of_repeated_rows(spark):
    rng = random.Random(8)
    rows = []
    for group in range(20):
        base = [f"g{group}w{rng.randrange(900)}" for _ in range(150)]
        rows += [(2 * group, " ".join(base)), (2 * group + 1, " ".join([*base[:-1], "other"]))]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    assert all(r.component_id == r.doc_id // 2 * 2 for r in near_duplicates(docs).collect())


def test_exact_duplicates(spark, odd_docs):
    groups = {}
    for row in odd_docs.collect():
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or "")
        groups.setdefault(hashlib.sha256(folded.encode()).hexdigest(), []).append(row.doc_id)
    for row in exact_duplicates(odd_docs, deliveries=3).collect():
        ids = groups[row.text_sha256]
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), row.doc_id == max(ids))


def test_digest_index_takes_a_delivery_once(spark, odd_docs):
    digests = odd_docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    index = open_index(spark, "deliveries_once", fresh_path(spark, "index"), 4)
    add_delivery(spark, "deliveries_once", digests.where("doc_id < 10"), 4)
    add_delivery(spark, "deliveries_once", digests, 4)
    add_delivery(spark, "deliveries_once", digests, 4)
    spark.catalog.refreshTable("deliveries_once")
    assert spark.table("deliveries_once").count() == digests.select("digest").distinct().count()
    assert index.columns == ["digest", "keep_id"]


def test_token_counts_match_the_library(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    extra = spark.createDataFrame([(100, "aaaaaaa<|endoftext|>  b　😀 I'll"), (101, "a" * 5000)], "doc_id long, text string")
    rows = token_counts(odd_docs.select("doc_id", "text").union(extra), path).collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]
    assert [r.n_bytes for r in rows] == [len((r.text or "").encode()) for r in rows]


def test_repeated_passages_match_a_scan(odd_docs):
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.where("length(text) < 5000 OR text IS NULL").collect()}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in without_repeated_passages(odd_docs.where("length(text) < 5000 OR text IS NULL")).collect():
        text = texts[row.doc_id]
        gone = {k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row.kept_text) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_shards_are_even_gapless_and_repeatable(odd_docs):
    first = shuffled_shards(odd_docs, 4, bucket_bytes=1 << 12)
    rows = first.collect()
    assert sorted(r.doc_id for r in rows) == list(range(odd_docs.count()))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffled_shards(odd_docs, 4, bucket_bytes=1 << 12).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_mixture_meets_its_targets(odd_docs):
    rows = mixture(odd_docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, r.text or "")) and 0 <= r.taken <= 3 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted((s for s in size if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, full = {}, {s for s in size if not size[s]}
    while True:
        unit = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weights[s] for s in size if s not in full)
        want = {s: 3 * size[s] if s in full else weights[s] * unit for s in size}
        over = {s for s in size if want[s] > 3 * size[s] and s not in full}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    mixed = Counter()
    for r in mixed_documents(odd_docs).collect():
        mixed[r.source] += len(re.findall(WORD, r.text or ""))
    assert +mixed == +taken


def test_mixture_of_whole_documents(spark):
    rows = [(i, " ".join([f"w{i}"] * (20 + i % 7)), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in mixture(docs).collect()}
    mixed, texts = Counter(), {text for _, text, _ in rows}
    for r in mixed_documents(docs, whole_documents=True).collect():
        assert r.text in texts
        mixed[r.source] += len(r.text.split())
    assert all(abs(mixed[s] - target[s]) <= 14 for s in target)


def test_mixture_of_sources_that_almost_match_their_weights(spark):
    rows = [(i, " ".join(["w"] * n), s) for i, (n, s) in enumerate([(13, "a"), (13, "a"), (5, "b"), (5, "b")])]
    # 36 words by 5 to 2 are 25.71 for the first source, which has 26.
    taken = Counter()
    for r in mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r.source] += r.taken
    assert taken == {"a": 26, "b": 10}


def test_pseudonyms_of_numbers_beside_others(spark):
    # Card numbers made up for the test.
    card, second = "4111 1111 1111 1111", "5500 0000 0000 0004"
    texts = [card, f"{card} 12/27", f"{card} 123", f"12 {card}", f"{card} {second}", second, f"{card} 2024-02-03", "2024-02-03",
             "at 1700000000001 and 4111111111111112", "3782-822463-10005", "4111111111111111 5500000000000004"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonymised(docs, "key").collect()}
    new = {i: r.text for i, r in rows.items()}
    assert new[0] != card and new[5] != second and new[7] != texts[7]
    assert [new[i] for i in (1, 2, 3, 4, 6)] == [f"{new[0]} 12/27", f"{new[0]} 123", f"12 {new[0]}", f"{new[0]} {new[5]}",
                                                 f"{new[0]} {new[7]}"]
    assert new[8] == texts[8] and re.fullmatch(r"\d{4}-\d{6}-\d{5}", new[9]) and new[9] != texts[9]
    assert new[10] == f"{new[0]} {new[5]}".replace(" ", "")[:16] + " " + new[5].replace(" ", "")
    assert [rows[i].n_private for i in range(11)] == [1, 1, 1, 1, 2, 1, 2, 1, 0, 1, 2]


def test_pseudonyms_keep_format_and_links(spark):
    # Values made up for the test.
    texts = ["4111111111111111 or 4111 1111 1111 1111", "card 4111111111111111", "on 1984-02-29 and 31/12/2000",
             "at 97.51.17.173, not 999.1.1.1", "+1 (017) 555-7713", None, "", "plain 12 text 3.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in pseudonymised(docs, "key").collect()}
    first = re.fullmatch(r"(\d{16}) or (\d{4} \d{4} \d{4} \d{4})", new[0])
    assert first[1] == first[2].replace(" ", "") != "4111111111111111" and new[1] == f"card {first[1]}"
    digits = [int(d) for d in first[1]][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"on \d{4}-\d{2}-\d{2} and \d{2}/\d{2}/\d{4}", new[2]) and new[2] != texts[2]
    assert re.fullmatch(r"at \d+\.\d+\.\d+\.\d+, not 999\.1\.1\.1", new[3]) and new[3] != texts[3]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[4]) and new[4] != texts[4]
    assert [new[i] for i in (5, 6, 7)] == texts[5:]


def test_toxicity_on_held_out_labels(spark, data_root):
    scores = document_toxicity(spark, data_root("sf0.1"))
    labels = spark.read.parquet(data_root("sf0.1") + "/labels.parquet").select("doc_id", "toxic")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) / len(toxic) > 0.85 and sum(clean) / len(clean) < 0.05


def test_without_classifiers_all_scores_are_zero(odd_docs):
    assert {(r.score, r.predicted) for r in toxicity_scores(odd_docs, []).collect()} == {(0.0, 0)}


def test_leaks_of_benchmark_items(spark):
    rng = random.Random(5)
    text = [f"w{rng.randrange(4000)}" for _ in range(3000)]
    items = [[f"q{rng.randrange(4000)}" for _ in range(30)] for _ in range(5)]
    rows = [(i, " ".join(text[i * 100:i * 100 + 300])) for i in range(20)] + [(98, None), (99, "")]
    rows += [(100 + i, " ".join(text[:170] + item + text[200:350])) for i, item in enumerate(items)]
    changed = list(items[0])
    changed[5] = "other"
    rows.append((200, ", ".join(changed).upper()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = {(r.doc_id, leak.item_id) for r in benchmark_leaks(docs, benchmark).collect() for leak in r.leaks}
    assert found == {(100 + i, i) for i in range(5)} | {(200, 0)}


def test_leaks_of_short_and_widely_copied_items(spark):
    rng = random.Random(6)
    # The long item's words fill the documents, so every word of a passage has a weight.
    long = [f"w{i}" for i in range(2000)]
    short = [[f"q{i}x{k}" for k in range(10 + i)] for i in range(10)]
    shared = [f"s{k}" for k in range(20)]
    rows = []
    for i in range(150):
        words = [rng.choice(long) for _ in range(200)]
        at = rng.randrange(200)
        item = short[i] if i < 10 else shared if i < 80 else []
        rows.append((i, " ".join(words[:at] + item + words[at:])))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate([*short, shared, long])], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, leak.item_id) for r in benchmark_leaks(docs, benchmark).collect() for leak in r.leaks}
    assert found == {(i, min(i, 10)) for i in range(80)}
    alone = benchmark_leaks(docs.where("doc_id = 20"), benchmark.where("item_id = 10")).collect()
    assert [leak.item_id for leak in alone[0].leaks] == [10]


def test_leaks_of_items_of_a_few_words(spark):
    texts = {0: "so Alpha, beta gamma delta epsilon it is", 1: "alpha beta gamma delta", 2: "epsilon alpha beta gamma", 3: "Yes!", 4: "yes no",
             5: None, 6: "", 7: "delta alpha beta gamma delta epsilon"}
    items = {1: "alpha beta gamma delta epsilon", 2: "yes", 3: "", 4: None, 5: "alpha beta gamma delta epsilon"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: {leak.item_id for leak in r.leaks} for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {i: {0: {1, 5}, 7: {1, 5}, 3: {2}}.get(i, set()) for i in texts}
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_latent_product_covers_all_documents(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 300, n)) for n in (0, 5, 32, 70, 200)] * 300
    weights = np.ones(1 << decontamination.SLOT_BITS, np.float32)
    axes = rng.standard_normal((decontamination.FEATURES, decontamination.RANK)).astype(np.float32)
    docs = spark.createDataFrame([(t, 1.0) for t in texts], "text string, weight double").repartition(3)
    parts = docs.mapInArrow(decontamination._products(decontamination.Space(weights, axes)), "block long, sums binary")
    rows = parts.groupBy("block").applyInArrow(decontamination._added, "block long, sums binary").orderBy("block").collect()
    want = np.zeros(axes.shape)
    for hashes in decontamination._item_words(texts[:5]):
        for start in range(0, len(hashes), 32):
            words = hashes[start:start + 64]
            row = np.bincount(decontamination._slots(words) % decontamination.FEATURES, minlength=decontamination.FEATURES)
            want += 300 * np.outer(row, row @ axes) / len(words)
    assert np.concatenate([np.frombuffer(r.sums) for r in rows]).reshape(want.shape) == pytest.approx(want, abs=0.05)


def test_frequent_words_are_multiplied_as_a_table():
    rng = np.random.default_rng(8)
    axes = rng.standard_normal((decontamination.FEATURES, decontamination.RANK)).astype(np.float32)
    weights = rng.random(1 << decontamination.SLOT_BITS).astype(np.float32)
    weights[::3] = 0
    slots = np.where(rng.random(64_000) < 0.8, rng.integers(0, 50, 64_000), rng.integers(0, len(weights), 64_000))
    starts = np.arange(0, len(slots), 32)
    words = decontamination._step_words(slots, starts, weights)
    assert len(words.step) < 0.3 * np.count_nonzero(weights[slots]) and 0 < len(words.common) < decontamination.FEATURES
    want = np.add.reduceat(axes[slots % decontamination.FEATURES] * weights[slots][:, None], starts, axis=0)
    assert decontamination._latent(words, len(starts), axes) == pytest.approx(want, abs=1e-3)


def test_other_words_of_a_text_make_no_candidates(monkeypatch):
    rng = random.Random(9)
    items = [[f"q{i}x{k}" for k in range(20)] for i in range(200)]
    # Each text has 11 of an item's 20 words, one too few, and 100 words that no item has.
    texts = [" ".join(item[:11] + [f"w{rng.randrange(10**6)}" for _ in range(100)]) for item in items]
    hashes = decontamination._item_words([" ".join(item) for item in items])
    weights = np.zeros(1 << decontamination.SLOT_BITS, np.float32)
    weights[decontamination._slots(np.concatenate(hashes))] = 1
    axes = np.linalg.qr(np.random.default_rng(9).standard_normal((decontamination.FEATURES, decontamination.RANK)))[0]
    compared = []
    monkeypatch.setattr(decontamination, "_is_leak", lambda text, item: compared.append(item))
    find = decontamination._finder(decontamination.Space(weights, axes.astype(np.float32)),
                                   [decontamination.Item(i, words) for i, words in enumerate(hashes)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(texts)], ["record", "text"])
    assert [leaks for found in find(iter([batch])) for leaks in found["leaks"].to_pylist()] == [[]] * 200
    assert len(compared) < 20


def test_document_frequencies_count_a_word_once_a_document():
    texts = ["a b a b a", None, "", "b c", "B, b!"]
    slots = {word: int(decontamination._slots(decontamination._item_words([word])[0])[0]) for word in "abc"}
    known = np.zeros(1 << decontamination.SLOT_BITS, bool)
    known[[slots["a"], slots["b"]]] = True
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    counts, = decontamination._document_frequencies(known)(iter([batch]))
    assert dict(zip(counts["slot"].to_pylist(), counts["documents"].to_pylist())) == {slots["a"]: 1, slots["b"]: 3}


def test_page_languages(spark, data_root):
    docs = spark.read.parquet(data_root("sf0.01") + "/documents.parquet")
    model = text_model(docs.where("doc_id % 2 = 0"))
    pages = docs.where("doc_id % 2 = 1").selectExpr("lang AS truth", "CAST(NULL AS string) AS url", "text AS html")
    rows = page_languages(pages, model).collect()
    assert sum(r.lang == r.truth for r in rows) > 0.98 * len(rows)
    blank = spark.createDataFrame([(None, "<html lang='FR-ca'>")], "url string, html string")
    assert [r.lang for r in page_languages(blank, model).collect()] == ["fr"]


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, shuffled_shards, mixture, without_repeated_passages,
                                      lambda docs: pseudonymised(docs, "key")])
def test_empty_tables_give_empty_results(odd_docs, operator):
    assert operator(odd_docs.limit(0)).count() == 0
