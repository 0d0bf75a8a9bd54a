"""Alignment of two tokenizers' tokens over the same text.

A byte-level BPE vocabulary (A) and a sentence-piece model (B) both cut a text
into runs of bytes.  For every batch, two ``merge_asof`` joins keyed by document
find the token of the other side that covers each token's start; both directions
together are the overlapping pairs, and where both sides start a token, a group
begins.  Neither tokenizer joins letters with a space after them, so the tokens of a
word do not depend on its neighbours, and a task aligns each word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.llm.text_arrays import text_slices
from plantflow.llm.tokens import PRE_TOKENS, _byte_letters
from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

# Words whose alignment a task remembers.
REMEMBERED = 600_000
# Id pairs that are sent to every task; a larger table is joined instead.
BROADCAST_PAIRS = 4 << 20
FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_FIGURE_TYPES = ", ".join(f"{name} long" for name in FIGURES)


class Tokenizers(NamedTuple):
    """Token bytes by id of the byte-level vocabulary, and the sentence-piece model file."""

    byte_tokens: list[bytes]
    piece_model: bytes


def load_tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """Read a byte-level BPE file whose ids follow its merges, and a sentence-piece model."""
    with open(byte_path, encoding="utf-8") as file:
        stored_file = json.load(file)
    ids, special = stored_file["model"]["vocab"], {t["content"] for t in stored_file["added_tokens"]}
    merges = [m if isinstance(m, list) else m.split(" ") for m in stored_file["model"]["merges"]]
    order = [ids[a + b] for a, b in merges]
    if order != sorted(order):
        raise ValueError(f"{byte_path} does not number its tokens in the order of its merges")
    letters = {letter: byte for byte, letter in enumerate(_byte_letters())}
    tokens = [b""] * (max(ids.values()) + 1)
    for text, number in ids.items():
        if text not in special:
            tokens[number] = bytes(map(letters.__getitem__, text))
    with open(piece_path, "rb") as file:
        return Tokenizers(tokens, file.read())


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def split_words(text: str) -> list[str]:
    """Cut a text, with a space before it, at every space between another
    character than white space and the next one; each part comes without its
    first space."""
    if text.endswith(" ") or re.search(r"\s ", f" {text}"):
        return [part[1:] for part in re.split(r"(?<=\S)(?= (?s:.))", f" {text}")]
    return text.split(" ")


class Aligner:
    """Words that a Python worker has aligned, numbered, with their figures and pairs."""

    def __init__(self, files: Tokenizers) -> None:
        import sentencepiece
        import tiktoken

        ranks = {token: number for number, token in enumerate(files.byte_tokens) if token}
        self._a = tiktoken.Encoding("a", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=files.piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the sentence-piece model has pieces that cross a space")
        self._bytes = files.byte_tokens, [_piece_bytes(piece) for piece in pieces]
        self._sizes = [np.array([len(token) for token in side]) for side in self._bytes]
        names = [np.array([str(i) for i in range(len(side))], dtype=object) for side in self._bytes]
        # A token's id with what follows it: another of its side, the other side, a group, the word's end.
        self._names = np.concatenate([names[0] + ",", names[0] + "|", names[1] + ",", names[1] + ";", names[1] + "\n"])
        self.pairs: dict[int, int] = {}
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.figures = np.zeros((0, 4), np.int64)
        self.same = np.zeros(0, bool)
        self.links = np.zeros(0, np.int32)
        self.link_ends = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)

    def codes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the texts and where each text's words end."""
        words = [split_words(text) if text else [] for text in texts]
        limits = np.cumsum([0, *map(len, words)])
        words = list(chain.from_iterable(words))
        codes, new, at = self._look_up(words)
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            codes, new, at = self._look_up(words)
        if new:
            # Each word is aligned in the first document that has it.
            self._learn(list(new), np.searchsorted(limits, np.fromiter(new.values(), np.int64, len(new)), side="right"))
            codes[at] = [self.known[words[i]] for i in at.tolist()]
        self._uses += np.bincount(codes, minlength=len(self._uses))
        return codes, limits

    def links_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair numbers of the words' links, one word after the other, and their number per word."""
        sizes = self.link_ends[words + 1] - self.link_ends[words]
        ends = np.cumsum(sizes)
        return self.links[np.repeat(self.link_ends[words] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes

    def _forget(self) -> None:
        """Keep the words seen most often, up to a third of the room."""
        kept = np.flatnonzero(self._uses > max(1, np.sort(self._uses)[-(REMEMBERED // 3):][0]))
        self.links, sizes = self.links_of(kept)
        self.link_ends = np.append(0, np.cumsum(sizes))
        self.figures, self.same, self._uses = self.figures[kept], self.same[kept], self._uses[kept] // 2
        words = list(self.known)
        self.known = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.groups = [self.groups[old] for old in kept.tolist()]

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, dict[str, int], np.ndarray]:
        """Numbers of the known words, and the others with their first place and all places."""
        codes = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(codes < 0)
        backwards = at[::-1].tolist()
        first = dict(zip([words[i] for i in backwards], backwards))
        return codes, dict(sorted(first.items(), key=itemgetter(1))), at

    def _encoded(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both sides, tokens per word, and whether both give the word's bytes."""
        texts = [f" {word}" for word in words]
        sizes = pc.binary_length(pa.array(texts)).to_numpy()
        lists = self._b.encode(words, num_threads=1)
        ids = [None, np.fromiter(chain.from_iterable(lists), np.int64)]
        counts = [None, np.fromiter(map(len, lists), np.int64, len(words))]
        if any(word[-1].isspace() for word in words):
            # White space at the end of a text would join the next word.
            lists = [self._a.encode_ordinary(text) for text in texts]
            ids[0], counts[0] = np.fromiter(chain.from_iterable(lists), np.int64), np.fromiter(map(len, lists), np.int64)
        else:
            ids[0] = self._a.encode_to_numpy("".join(texts)).astype(np.int64)
            ends = np.searchsorted(np.cumsum(self._sizes[0][ids[0]]), np.cumsum(sizes), side="right")
            counts[0] = np.diff(ends, prepend=0)
        same = np.ones(len(words), bool)
        whole = "".join(texts).encode()
        for side, tokens in enumerate(ids):
            if b"".join(map(self._bytes[side].__getitem__, tokens.tolist())) != whole:
                parts = np.split(tokens, np.cumsum(counts[side])[:-1])
                same &= [b"".join(map(self._bytes[side].__getitem__, part.tolist())) == text.encode()
                         for part, text in zip(parts, texts)]
        ids = [tokens[np.repeat(same, count)] for tokens, count in zip(ids, counts)]
        return ids, [count * same for count in counts], same

    def _learn(self, words: list[str], documents: np.ndarray) -> None:
        ids, counts, same = self._encoded(words)
        sides = []
        for side, (tokens, count) in enumerate(zip(ids, counts)):
            ends = np.cumsum(self._sizes[side][tokens])
            sides.append(pd.DataFrame({"start": ends - self._sizes[side][tokens], "document": np.repeat(documents, count),
                                       "word": np.repeat(np.arange(len(words)), count), "token": tokens}))
        a, b = sides
        covered = [pd.merge_asof(own, other[["start", "document", "token"]].assign(begin=other["start"]), on="start",
                                 by="document", suffixes=("", "_other")) for own, other in ((a, b), (b, a))]
        begins = [side["start"].to_numpy() == side["begin"].to_numpy() for side in covered]
        # Where both sides start a token, the first direction has the pair already.
        inside = covered[1][~begins[1]]
        firsts, partners = (np.append(covered[0][x], inside[y]) for x, y in (("token", "token_other"), ("token_other", "token")))
        of_word = np.append(covered[0]["word"], inside["word"])
        order = np.argsort(of_word, kind="stable")
        distinct, place = np.unique((firsts << 32 | partners)[order], return_inverse=True)
        figures = np.zeros((len(words), 4), np.int64)
        figures[:, 0], figures[:, 1] = counts
        figures[:, 2] = np.bincount(a["word"][begins[0]], minlength=len(words))
        figures[:, 3] = np.bincount(of_word, minlength=len(words))
        numbers = [self.pairs.setdefault(pair, len(self.pairs)) for pair in distinct.tolist()]
        first = len(self.figures)
        self.groups += self._group_texts(sides, begins, same)
        self.known.update(zip(words, range(first, first + len(words))))
        self.figures = np.concatenate([self.figures, figures])
        self.same = np.append(self.same, same)
        self.links = np.append(self.links, np.array(numbers, np.int32)[place])
        self.link_ends = np.append(self.link_ends, self.link_ends[-1] + np.cumsum(figures[:, 3]))
        self._uses = np.append(self._uses, np.zeros(len(words), np.int64))

    def _group_texts(self, sides: list[pd.DataFrame], begins: list[np.ndarray], same: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2`` for every word."""
        if not len(sides[0]):
            return [""] * len(same)
        groups = [np.cumsum(flags) for flags in begins]
        size_a, size_b = map(len, self._bytes)
        last_a = np.append(groups[0][1:] != groups[0][:-1], True)
        last_b = np.append(groups[1][1:] != groups[1][:-1], True).astype(np.int64)
        words = sides[1]["word"].to_numpy()
        last_b += np.append(words[1:] != words[:-1], True)
        names = np.concatenate([sides[0]["token"] + size_a * last_a, sides[1]["token"] + 2 * size_a + size_b * last_b])
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        texts = iter("".join(self._names[names[order]].tolist()).split("\n"))
        return [next(texts) if ok else "" for ok in same]


_aligners: dict[int, Aligner] = {}


def _aligner(files: Tokenizers) -> Aligner:
    """The aligner of this Python worker, which keeps its words from task to task."""
    name = hash((files.piece_model, *files.byte_tokens))
    if name not in _aligners:
        _aligners.clear()
        _aligners[name] = Aligner(files)
    return _aligners[name]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str | None]]]:
    for part in text_slices(batch["text"]):
        yield part.first, batch["text"].slice(part.first, part.last - part.first).to_pylist()


def _usable(aligner: Aligner, codes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Texts whose words all keep their bytes on both sides."""
    strange = np.append(0, np.cumsum(~aligner.same[codes]))
    return strange[limits[1:]] == strange[limits[:-1]]


def _document_links(aligner: Aligner, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row of every text with tokens, the pair numbers of its distinct words, and how often each counts."""
    codes, limits = aligner.codes(texts)
    for row in np.flatnonzero(_usable(aligner, codes, limits) & (np.diff(limits) > 0)).tolist():
        words, times = np.unique(codes[limits[row]:limits[row + 1]], return_counts=True)
        pairs, sizes = aligner.links_of(words)
        yield row, pairs, np.repeat(times, sizes)


def _pair_counter(files: Tokenizers):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        documents, last = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in _texts(batch):
                for _, pairs, _ in _document_links(aligner, texts):
                    if len(aligner.pairs) > len(documents):
                        documents, last = (np.append(x, np.zeros(len(aligner.pairs), np.int64)) for x in (documents, last))
                    # Of a pair's places, only the one written last counts.
                    places = np.arange(len(pairs))
                    last[pairs] = places
                    documents[pairs[last[pairs] == places]] += 1
        found = np.flatnonzero(documents)
        names = np.fromiter(aligner.pairs, np.int64, len(aligner.pairs))
        yield pa.RecordBatch.from_arrays([pa.array(names[found]), pa.array(documents[found])], ["pair", "documents"])
    return counts


def _pair_lister(files: Tokenizers):
    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        for batch in batches:
            for first, texts in _texts(batch):
                for row, pairs, times in _document_links(aligner, texts):
                    names = np.fromiter(aligner.pairs, np.int64, len(aligner.pairs))
                    pairs, place = np.unique(pairs, return_inverse=True)
                    name = batch["name"][first + row].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(pairs), pa.binary()), pa.array(names[pairs]),
                         pa.array(np.bincount(place, times).astype(np.int64))], ["name", "pair", "times"])
    return pairs_of


def _link_counts(aligner: Aligner, words: np.ndarray, counts: pd.DataFrame | None) -> np.ndarray:
    """Per word, its links whose count is the highest of their A id, and the sum of the counts."""
    if counts is None:
        return np.zeros((len(words), 2), np.int64)
    links, sizes = aligner.links_of(words)
    # Pairs of other tables that this worker has met may lie beyond this one.
    rows = np.searchsorted(counts["pair"], np.fromiter(aligner.pairs, np.int64, len(aligner.pairs))).clip(max=len(counts) - 1)
    values = counts[["best", "documents"]].to_numpy(np.int64)[rows]
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(values[links], axis=0)])
    return sums[ends] - sums[ends - sizes]


def _aligned(files: Tokenizers, counts):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        table = counts and counts.value
        for batch in batches:
            for first, texts in _texts(batch):
                codes, limits = aligner.codes(texts)
                usable = _usable(aligner, codes, limits)
                words = np.flatnonzero(np.bincount(codes, minlength=len(aligner.known)))
                place = np.zeros(len(aligner.known), np.int64)
                place[words] = np.arange(len(words))
                by_word = np.concatenate([aligner.figures[words], _link_counts(aligner, words, table)], axis=1)
                sums = np.concatenate([np.zeros((1, len(FIGURES)), np.int64), np.cumsum(by_word[place[codes]], axis=0)])
                figures = (sums[limits[1:]] - sums[limits[:-1]]) * usable[:, None]
                names = list(map(aligner.groups.__getitem__, codes.tolist()))
                groups = [";".join(names[i:j]) if ok else "" for i, j, ok in zip(limits[:-1], limits[1:], usable)]
                yield pa.RecordBatch.from_arrays(
                    [batch["record"].slice(first, len(texts)), *map(pa.array, figures.T.copy()), pa.array(groups, pa.string())],
                    ["record", *FIGURES, "groups"])
    return align


def pair_documents(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """``pair, documents, best``: how many documents link the two ids, and
    whether no other partner of the A id has more.  A pair is the A id times
    2 ** 32 plus the B id."""
    pairs = (docs.select("text").mapInArrow(_pair_counter(files), "pair long, documents long")
             .groupBy("pair").agg(F.sum("documents").alias("documents")))
    pairs = stored(pairs, "token_pairs")
    most = pairs.groupBy(F.expr("pair >> 32").alias("a")).agg(F.max("documents").alias("most"))
    return (pairs.join(most, F.expr("pair >> 32 = a"))
            .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def token_alignment(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align the tokens of ``text`` (with a space before it) under both tokenizer files.

    Returns the columns of ``docs`` with, in place of columns of those names:
    ``n_a`` and ``n_b``, tokens of each side; ``n_groups``, the parts between
    bytes where both sides end a token; ``n_links``, overlapping token pairs;
    ``count_sum``, over the links, how many documents link the same two ids;
    ``n_best``, links whose count is the highest of their A id; ``groups``, the ids
    of each group as ``a1,a2|b1;a3|b2``.  A null or empty text, and one whose
    bytes a tokenizer changes, has zeros and no groups.  Rows that repeat a
    doc_id count as documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = load_tokenizers(byte_tokenizer, piece_tokenizer)
    kept = [c for c in docs.columns if c.lower() not in (*FIGURES, "groups")]
    rows = docs.select(F.struct(*kept).alias("record"), F.col("text").cast("string").alias("text"))
    pairs = stored(pair_documents(rows, files), "token_pair_counts")
    schema = f"record {rows.schema['record'].dataType.simpleString()}, {_FIGURE_TYPES}, groups string"
    if pairs.count() <= broadcast_pairs:
        counts = spark.sparkContext.broadcast(pairs.orderBy("pair").toPandas())
        return rows.mapInArrow(_aligned(files, counts), schema).select("record.*", *FIGURES, "groups")
    named = rows.withColumn("name", F.unhex(F.sha2("text", 256)))
    sums = (named.dropDuplicates(["name"]).select("name", "text").mapInArrow(_pair_lister(files), "name binary, pair long, times long")
            .join(pairs, "pair").groupBy("name")
            .agg(F.sum(F.expr("times * documents")).alias("count_sum"), F.sum(F.expr("IF(best, times, 0L)")).alias("n_best")))
    aligned = rows.mapInArrow(_aligned(files, None), schema).drop("n_best", "count_sum")
    return (aligned.withColumn("name", F.unhex(F.sha2("record.text", 256))).join(sums, "name", "left")
            .select("record.*", *(F.coalesce(name, F.lit(0)).alias(name) for name in FIGURES), "groups"))


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alignment of every row of ``documents`` under ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` of ``folder``, by default the one that TOKENIZER_DIR
    names, with a digest in place of the groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *FIGURES, digest.alias("groups_sha256"))
