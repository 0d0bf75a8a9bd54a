"""Token counts of a byte-level BPE vocabulary, without encoding text by text.

The distinct pre-tokens of a batch lie end to end in one array of symbols.  In
every step each pre-token merges its own lowest-ranked pair, all of them at
once, until no pair has a rank; what is left is counted.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

# How byte-level BPE vocabularies of this family cut a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 512
# Pre-token lengths that a task remembers between batches.
REMEMBERED = 1 << 20
_NO_RANK = np.iinfo(np.int32).max


def _pre_token_patterns() -> tuple[re.Pattern, re.Pattern]:
    """``PRE_TOKENS`` for texts within U+FFFF, its classes spelled out because
    the standard library then matches several times faster, and the characters
    beyond."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    classes = {name: "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{name}+", every))
               for name in (r"\p{L}", r"\p{N}", r"\s")}
    pattern = PRE_TOKENS.replace(r"\S", f"[^{classes[chr(92) + 's']}]")
    for name, members in classes.items():
        pattern = pattern.replace(f"^{name}", f"^{members}").replace(f"{name}+", f"[{members}]+").replace(name, members)
    return re.compile(pattern), re.compile("[\U00010000-\U0010ffff]")


class Vocabulary(NamedTuple):
    """Symbols of the 256 bytes, the mergeable pairs in sorted order with rank
    and merged symbol, and the special strings."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: tuple[str, ...]


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read the JSON file of a byte-level BPE tokenizer."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, before = stored["model"], stored["pre_tokenizer"]
    plain = before["type"] == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
    if model["type"] != "BPE" or not plain or stored["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    return Vocabulary(np.array([ids[c] for c in _byte_letters()], dtype=np.int64), pairs[order],
                      order.astype(np.int32), np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order],
                      tuple(t["content"] for t in stored["added_tokens"]))


def merged_lengths(pre_tokens: list[bytes], words: Vocabulary) -> np.ndarray:
    """Number of tokens of each pre-token (none of them empty)."""
    sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
    result = sizes.copy()
    symbols = words.byte_symbols[np.frombuffer(b"".join(pre_tokens), dtype=np.uint8)]
    names = np.arange(len(sizes))
    while len(symbols) > 1:
        owner = np.repeat(np.arange(len(sizes)), sizes)
        pair = (symbols[:-1] << 32) | symbols[1:]
        place = np.minimum(np.searchsorted(words.pairs, pair), len(words.pairs) - 1)
        known = (words.pairs[place] == pair) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, words.ranks[place], _NO_RANK), _NO_RANK)
        lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
        chosen = (rank == lowest[owner]) & (rank < _NO_RANK)
        # In a run such as "aaa" the pairs overlap: every second one merges.
        start = chosen & ~np.append(False, chosen[:-1])
        at = np.arange(len(chosen))
        chosen &= (at - np.maximum.accumulate(np.where(start, at, 0))) % 2 == 0
        hits = np.flatnonzero(chosen)
        symbols[hits] = words.merged[place[hits]]
        sizes = sizes - np.bincount(owner[hits], minlength=len(sizes))
        result[names] = sizes
        open_ = (lowest < _NO_RANK) & (sizes > 1)
        stay = open_[owner]
        stay[hits + 1] = False
        symbols, sizes, names = symbols[stay], sizes[open_], names[open_]
    return result


def _counter(words: Vocabulary):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, beyond = _pre_token_patterns()
        full = regex.compile(PRE_TOKENS)
        special = regex.compile("|".join(map(regex.escape, sorted(words.special, key=len, reverse=True))) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            totals = np.zeros(len(batch), dtype=np.int64)
            first = 0
            while first < len(batch):
                last, seen, found = first, 0, []
                while last < len(batch) and seen < 1 << 21:
                    text = batch["text"][last].as_py() or ""
                    pieces = special.split(text) if words.special else [text]
                    totals[last] += len(pieces) - 1
                    cut = full if beyond.search(text) else common
                    found.append([token for piece in pieces for token in cut.findall(piece)])
                    seen += len(text)
                    last += 1
                new = list(set().union(*found).difference(known))
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = list(set().union(*found))
                if new:
                    known.update(zip(new, merged_lengths([t.encode() for t in new], words).tolist()))
                for row, tokens in enumerate(found, first):
                    totals[row] += sum(map(known.__getitem__, tokens))
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch["record"], pc.binary_length(batch["text"]).cast(pa.int64()).fill_null(0), pa.array(totals)],
                ["record", "n_bytes", "n_tokens"])
    return counts


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of ``text`` under the byte-level BPE tokenizer file ``tokenizer``.

    Returns the columns of ``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than 512 tokens) in place of columns of those names.
    The counts are those of the tokenizer itself without added tokens; special
    strings inside a text count as one token each.  Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    rows = docs.select(F.struct(*kept).alias("record"), F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(_counter(load_vocabulary(tokenizer)),
                              f"record {rows.schema['record'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select("record.*", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every row of ``documents``; the tokenizer defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer).drop("text")
