"""Spelling variants by PartEnum signatures of letter multisets.

A word's letters, each with its count so far (``e1 e2 t1``), are a binary vector.
One inserted, deleted or replaced letter changes at most two of its places.  The
places are dealt into three parts, so at least one part is the same in any two
variants: its letters are an exact signature.  One edit also lies among the first
three letters, the last three or between them, and what it leaves alone joins the
signature.  An equi-join finds the candidates, and the edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.runtime import ship_package

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times more often than a variant its usual form occurs.
FORM_FACTOR = 10
PARTS = 3
END_LETTERS = 3
# Letters from the most to the least common, to deal them evenly into the parts.
COMMON_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
# Words that a task counts before it hands them on.
COUNTED = 1 << 18


def _letter_bytes() -> bytes:
    """Latin-1 letters (A-Z as a-z, U+00C0 to U+00FF), and a space for every other byte."""
    letters = {*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)}
    table = bytearray(b if b in letters else 0x20 for b in range(256))
    table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    return bytes(table)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, counts = _letter_bytes(), Counter()

    def taken() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch["text"]:
            words = (text.as_py() or "").encode("latin-1", "replace").translate(table).split()
            counts.update([word for word in words if len(word) >= LEAST_LETTERS])
            if len(counts) > COUNTED:
                yield taken()
    yield taken()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for the words of at least seven letters that occur at least
    twice in ``text``.  A word is a run of A-Z (taken as a-z), a-z and U+00C0 to
    U+00FF; null texts have none."""
    ship_package(docs.sparkSession)
    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def signatures(word: str) -> list[str]:
    """Signatures of a word; two words within one edit share at least one."""
    parts = [""] * PARTS
    for letter, count in sorted(Counter(word).items()):
        place = COMMON_LETTERS.find(letter)
        for seen in range(count):
            parts[((place if place >= 0 else ord(letter)) + seen) % PARTS] += letter
    # The longer of two variants has as many letters as the word or one more.
    intact = [len(word) - END_LETTERS, len(word) + 1 - END_LETTERS]
    ends = [word[:END_LETTERS] + "." + word[-END_LETTERS:], *(word[:n] + "." for n in intact), *("." + word[-n:] for n in intact)]
    return [f"{i}{part} {end}" for i, part in enumerate(parts) for end in ends]


def _odd_letters(word: str) -> int:
    """One bit for every letter that occurs an odd number of times; an edit changes at most two."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"].to_pylist()
        found = [signatures(word) for word in words]
        rows = np.repeat(np.arange(len(words)), list(map(len, found)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([s for of_word in found for s in of_word], pa.string()), batch["word"].take(pa.array(rows)),
             batch["n"].take(pa.array(rows)), pa.array(np.array(list(map(_odd_letters, words)), np.int64)[rows])],
            ["signature", "word", "n", "letters"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for all words of ``words (word, n)`` that one
    inserted, deleted or replaced letter turns into each other; both directions."""
    signed = (words.mapInArrow(_signed, "signature string, word string, n long, letters long")
              .select(F.xxhash64("signature").alias("key"), "word", "n", "letters"))
    other = signed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"))
    # The planner knows the size of the words, not that of their many signatures.
    pairs = (signed.hint("merge").join(other, "key")
             .where("word < other AND bit_count(letters ^ other_letters) <= 2 AND levenshtein(word, other, 1) = 1")
             .select("word", "n", "other", "other_n").distinct())
    return pairs.select(F.explode(F.array(F.struct("word", "other", "other_n"),
                                          F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
                        .alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that the forms lead to.
    Every step doubles the way covered, and a form is at least ten times as
    common as its word, so a few steps reach the end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of ``text`` with their usual spelling.

    Returns one row per word of :func:`word_counts`: ``n``, its occurrences;
    ``n_near``, the words one edit away; ``form``, the most common of these (the
    first in code-point order among equals) if it is at least ten times as common
    as the word, with its count ``form_n``; ``root``, where the forms lead in the
    end, or the word itself.  Repeated rows count again; an empty table has no
    words.  Other columns are ignored.
    """
    words = stored(word_counts(docs), "words")
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")))
    usual = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "word_forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
