"""Similar documents, spelling variants and token alignment against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from plantflow.llm import similar_documents as similar_module
from plantflow.llm.similar_documents import similar_documents
from plantflow.llm.spelling_variants import spelling_variants
from plantflow.llm.storage import stored
from plantflow.llm.token_alignment import FIGURES, load_tokenizers, token_alignment, _piece_bytes


def _documents(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")).select("doc_id", "text")


def _near_copies():
    """Made-up documents: copies of a base text with up to nine changed words, short and blank ones."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    texts = [None, "", " \n", "one", "One", "one two three", "one two three four five", "one two three four five six"]
    for changes in range(300):
        words = list(base)
        for _ in range(changes % 10):
            words[rng.randrange(150)] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words[:150 - changes % 4]))
    return dict(enumerate(texts)) | {900: " ".join(base * 40), 901: " ".join([*base * 40, "end"])}


def _groups(texts):
    sets, holders, group = {}, defaultdict(list), {d: d for d in texts}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        own = sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        common = Counter(other for token in own for other in holders[token])
        for other, both in common.items():
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                low, high = sorted((group[doc_id], group[other]))
                group = {d: low if g == high else g for d, g in group.items()}
        for token in own:
            holders[token].append(doc_id)
    return {d: (len(sets[d]), group[d]) for d in texts}


@pytest.mark.parametrize("source", ["made up", "sf0.001"])
def test_similar_documents_match_all_pairs(spark, source):
    texts = _near_copies() if source == "made up" else {r.doc_id: r.text for r in _documents(spark, source).collect()}
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in texts.items()], "doc_id long, text string, size int, signature string")
    rows = similar_documents(docs.union(docs.where("doc_id % 7 = 0"))).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups(texts) and len(rows) == len(texts)


def _variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    cut, near, form = defaultdict(set), defaultdict(set), {}
    for word in counts:
        for i in range(len(word)):
            cut[i, word[:i] + word[i + 1:]].add(word)
    for (_, short), words in cut.items():
        for word in words:
            near[word] |= words - {word}
            if short in counts:
                near[word].add(short)
                near[short].add(word)
    for word in counts:
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_match_all_edits(spark):
    rng = random.Random(2)
    # Words made up for the test; every tenth copy lacks a letter, some of them two.
    words = ["elephant", "relevance", "élevages", "Anagrams", "managers", "aaaaaaa", "aaaaaaaa", "straße und"]
    texts = [None, "", "short words"]
    for i in range(3000):
        word = rng.choice(words[:1 + i % len(words)])
        for _ in range((i % 10 == 0) + (i % 90 == 0)):
            at = rng.randrange(len(word))
            word = word[:at] + word[at + 1:]
        texts.append(f"{word}, {word.upper()}-x")
    docs = spark.createDataFrame([(t, 5, "a") for t in texts], "text string, n int, word string")
    rows = spelling_variants(docs).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == _variants(texts)


def _alignment(texts, byte_path, piece_path):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    library = tokenizers.Tokenizer.from_file(byte_path)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    tokens = load_tokenizers(byte_path, piece_path).byte_tokens
    links, found, documents, most = {}, {}, Counter(), Counter()
    for doc_id, text in texts.items():
        ids = [library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        parts = [[tokens[i] for i in ids[0]], [_piece_bytes(pieces.id_to_piece(i)) for i in ids[1]]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            links[doc_id], found[doc_id] = [], (0, 0, 0, 0, "")
            continue
        links[doc_id], groups, i, j, ends, group = [], [], 0, 0, [len(parts[0][0]), len(parts[1][0])], ([ids[0][0]], [ids[1][0]])
        while True:
            links[doc_id].append((ids[0][i], ids[1][j]))
            a_ends, b_ends = ends[0] <= ends[1], ends[1] <= ends[0]
            if a_ends and b_ends:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
            i, j = i + a_ends, j + b_ends
            if i == len(ids[0]):
                break
            for side, moved, at in ((0, a_ends, i), (1, b_ends, j)):
                if moved:
                    ends[side] += len(parts[side][at])
                    group[side].append(ids[side][at])
        found[doc_id] = (len(ids[0]), len(ids[1]), len(groups), len(links[doc_id]), ";".join(groups))
        documents.update(set(links[doc_id]))
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return {d: (*f[:4], sum(documents[p] == most[p[0]] for p in links[d]), sum(documents[p] for p in links[d]), f[4])
            for d, f in found.items()}


@pytest.mark.parametrize("broadcast_pairs", [1 << 20, 0])
def test_token_alignment_matches_the_libraries(spark, broadcast_pairs):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", " \n", "\t", "é", "😀", "'s", "12", "<|endoftext|>", "<s>", "<0x41>", "▁", "　", "\xa0", "ﬁ",
             "\x1c", "\x00", ".", "Zq", "\r\n", "xxx"]
    texts = {i: "".join(rng.choice(parts[i % 3 * 2:]) for _ in range(rng.randrange(50))) for i in range(400)}
    texts |= {900: None, 901: "", 902: " ", 903: "a " * 5000, 904: "b" * 3000}
    texts |= {1000 + r.doc_id: r.text for r in _documents(spark, "sf0.001").collect()}
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(d, t, "x", 7) for d, t in texts.items()], "doc_id long, text string, groups string, other int")
    rows = token_alignment(docs, *paths, broadcast_pairs=broadcast_pairs).collect()
    assert {r.doc_id: (*(r[name] for name in FIGURES), r.groups) for r in rows} == _alignment(texts, *paths)
    assert {(r.other, r.text == texts[r.doc_id]) for r in rows} == {(7, True)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert similar_documents(docs).count() == spelling_variants(docs).count() == token_alignment(docs, *paths).count() == 0


def test_signatures_are_joined_in_parts(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        table = stored(df, name)
        if name == "signature_members":
            sizes.append(table.count())
        return table

    monkeypatch.setattr(similar_module, "stored", counted)
    docs = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> concat('w', i * (id DIV 2 + 1)))) AS text")
    groups = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert groups == {i: i - i % 2 for i in range(200)}
    assert 0 < max(sizes) < sum(sizes) / 4
