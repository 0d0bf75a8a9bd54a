"""Benchmark passages in training documents, found by latent semantic retrieval.

Passages of 64 words become TF-IDF vectors over the benchmark's words, and a
randomised SVD gives the latent space in which they are compared.  Passages
that hold 0.55 or more of a piece of a benchmark item, whatever else is in them,
are candidates; the longest common word sequence, and for paraphrases the item's
closing words, decide.
Words are runs of letters and digits, so punctuation and case do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.text_arrays import PUNCTUATION, Words, random_words, text_slices, words_of
from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

# Words from one passage start to the next; a passage is two steps long.
STEP_WORDS = 32
CANDIDATE_SHARE = 0.55
# Least weight of a benchmark word, so that items found in every document still count.
LEAST_WEIGHT = 0.5
# Share of an item's words, in order, that proves a leak; a paraphrase keeps
# fewer but still gives the answer, the item's last words.
COPIED_SHARE = 0.8
PARAPHRASED_SHARE = 0.6
ANSWER_WORDS = 4
# The latent space, fitted to all documents and the benchmark: hashed features and rank.
SLOT_BITS = 22
FEATURES = 4096
RANK = 192
# Features whose sums travel together when the tasks' matrices are added up.
BLOCK_FEATURES = 16
# Weight of the benchmark's own passages in the fit, which keeps rare words in the space.
BENCHMARK_WEIGHT = 5.0
POWER_STEPS = 2
# A feature found more than once in so many steps is common; most cells of a table of common features.
COMMON_STEPS = 256
TABLE_CELLS = 1 << 23
# Bits of a passage's word signature.
WORD_BITS = 1024
# Items that one pass over the documents looks for.
BLOCK_ITEMS = 20_000


_PLACES = random_words(41, 2 * ANSWER_WORDS) | np.uint64(1)
_LEAKS = "array<struct<item_id:bigint,share:double>>"


class Space(NamedTuple):
    """Weight of every word slot (0 outside the benchmark) and the latent axes."""

    weights: np.ndarray
    axes: np.ndarray


class Item(NamedTuple):
    item_id: int | None
    words: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _item_words(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for part in text_slices(pa.array(texts, pa.string())):
        words = words_of(part, PUNCTUATION)
        hashes = words.hashes()
        found += [hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:])]
    return found


def _document_frequencies(known: np.ndarray):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch["text"], 1 << 19):
                words = words_of(part, PUNCTUATION)
                slots = _slots(words.hashes())
                wanted = known[slots]
                limits = np.append(0, np.cumsum(wanted))[words.rows].tolist()
                slots = slots[wanted]
                for first, last in zip(limits[:-1], limits[1:]):
                    # Counts a slot once, however often the document has it.
                    total[slots[first:last]] += 1
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "documents"])
    return counts


def _add_product(total: np.ndarray, hashes: np.ndarray, limits: np.ndarray, row_weights: np.ndarray, space: Space) -> None:
    """Add ``A'A axes`` for the matrix ``A`` of a slice's passages, each scaled to its row's weight."""
    rows, starts = _steps(limits)
    if not len(rows):
        return
    slots = _slots(hashes)
    words = _step_words(slots, starts, space.weights)
    vectors = _with_next(_latent(words, len(starts), space.axes), rows)
    squares = np.add.reduceat(space.weights[slots].astype(np.float64) ** 2, starts)
    follows = np.flatnonzero(rows[1:] == rows[:-1])
    norms = squares.copy()
    norms[follows] += squares[follows + 1]
    vectors *= (row_weights[rows] ** 2 / np.maximum(norms, 1e-9)).astype(np.float32)[:, None]
    # A word counts in the passage that starts at its step and in the one before.
    steps = vectors.copy()
    steps[follows + 1] += vectors[follows]
    total[words.common] += words.table.T @ steps
    _add_rows(total, words.feature, steps, words.step, words.weight)


def _products(space: Space):
    """Each task's share of the product, in blocks of features."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, RANK))
        for batch in batches:
            row_weights = batch["weight"].to_numpy()
            for part in text_slices(batch["text"], 1 << 19):
                words = words_of(part, PUNCTUATION)
                _add_product(total, words.hashes(), words.rows, row_weights[part.first:part.last], space)
        blocks = total.reshape(-1, BLOCK_FEATURES * RANK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks])],
                                         ["block", "sums"])
    return partial


def _added(group: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK_FEATURES * RANK)
    for sums in group["sums"]:
        total += np.frombuffer(sums.as_py())
    return pa.table({"block": group["block"][:1], "sums": pa.array([total.tobytes()])})


def fit_space(docs: DataFrame, benchmark: DataFrame) -> Space:
    """Weigh the benchmark's words by their rarity in all of ``docs`` and fit the
    latent axes by subspace iteration, each step one distributed product."""
    marked = benchmark.select("text").mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array(np.unique(_slots(np.concatenate(
            [np.zeros(0, np.uint64), *_item_words(batch["text"].to_pylist())]))))], ["slot"]) for batch in batches),
        "slot long").distinct()
    known = np.zeros(1 << SLOT_BITS, dtype=bool)
    known[[row.slot for row in marked.collect()]] = True
    total = docs.count()
    counted = docs.select("text").mapInArrow(_document_frequencies(known), "slot long, documents long")
    weights = np.where(known, max(np.log(1.0 + total), LEAST_WEIGHT), 0.0).astype(np.float32)
    for row in counted.groupBy("slot").agg(F.sum("documents").alias("documents")).collect():
        weights[row.slot] = max(np.log((1 + total) / (1 + row.documents)), LEAST_WEIGHT)
    passages = docs.select("text", F.lit(1.0).alias("weight")).union(benchmark.select("text", F.lit(BENCHMARK_WEIGHT)))
    basis = np.linalg.qr(np.random.Generator(np.random.PCG64(31)).standard_normal((FEATURES, RANK)))[0]
    for _ in range(POWER_STEPS):
        partial = passages.mapInArrow(_products(Space(weights, basis.astype(np.float32))), "block long, sums binary")
        product = np.zeros((FEATURES // BLOCK_FEATURES, BLOCK_FEATURES * RANK))
        for row in partial.groupBy("block").applyInArrow(_added, "block long, sums binary").collect():
            product[row.block] = np.frombuffer(row.sums)
        product = product.reshape(FEATURES, RANK)
        basis = np.linalg.qr(product)[0]
    return Space(weights, basis.astype(np.float32))


def common_words(text: np.ndarray, item: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``item``."""
    places: dict[int, int] = {}
    for at, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | (1 << at)
    full = (1 << len(item)) - 1
    free = full
    for word in text.tolist():
        hit = free & places.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _is_leak(text: np.ndarray, item: np.ndarray) -> float | None:
    if sum(map(set(text.tolist()).__contains__, item.tolist())) < PARAPHRASED_SHARE * len(item):
        return None
    share = common_words(text, item) / len(item)
    if share >= COPIED_SHARE:
        return share
    answer = item[-ANSWER_WORDS:]
    if share >= PARAPHRASED_SHARE and len(text) >= len(answer):
        if (np.lib.stride_tricks.sliding_window_view(text, len(answer)) == answer).all(axis=1).any():
            return share
    return None


class StepWords(NamedTuple):
    """Weighted words of a slice's steps: a table of steps by ``common`` features,
    and the step, feature and weight of every other word."""

    common: np.ndarray
    table: np.ndarray
    step: np.ndarray
    feature: np.ndarray
    weight: np.ndarray


def _step_words(slots: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> StepWords:
    """The benchmark's words from each start to the next.  A few features make up most
    of a text; as a table they are multiplied much faster than word by word."""
    known = np.flatnonzero(weights[slots])
    step = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(slots))))[known]
    # With the type object of an unpickled array, np.add.at is four times slower; astype renews it.
    feature, weight = slots[known] % FEATURES, weights[slots[known]].astype(np.float32)
    counts = np.bincount(feature, minlength=FEATURES)
    common = np.argsort(-counts, kind="stable")[:TABLE_CELLS // max(1, len(starts))]
    common = common[counts[common] > len(starts) // COMMON_STEPS]
    place = np.full(FEATURES, -1)
    place[common] = np.arange(len(common))
    place = place[feature]
    often, rest = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
    table = np.zeros(len(starts) * len(common), dtype=np.float32)
    np.add.at(table, step[often] * len(common) + place[often], weight[often])
    return StepWords(common, table.reshape(len(starts), len(common)), step[rest], feature[rest], weight[rest])


def _add_rows(total: np.ndarray, to: np.ndarray, rows: np.ndarray, at: np.ndarray, weights: np.ndarray) -> None:
    """Add ``rows[at]``, weighted, to the rows ``to`` of ``total``."""
    for first in range(0, len(to), 1 << 12):
        left = np.argsort(to[first:first + (1 << 12)], kind="stable") + first
        while len(left):
            # One row for each target at a time, so that no sum is overwritten.
            new = np.diff(to[left], prepend=-1) != 0
            once, left = left[new], left[~new]
            total[to[once]] += rows[at[once]] * weights[once][:, None]


def _latent(words: StepWords, steps: int, axes: np.ndarray) -> np.ndarray:
    """Latent sums of the words of each step."""
    sums = np.zeros((steps, RANK), dtype=np.float32)
    sums += words.table @ axes[words.common]
    _add_rows(sums, words.step, axes, words.feature, words.weight)
    return sums


def _steps(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every step of a slice; ``limits`` are the rows' first words."""
    counts = np.diff(limits)
    steps = -(-counts // STEP_WORDS)
    rows = np.repeat(np.arange(len(counts)), steps)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(steps) - steps, steps)
    return rows, limits[rows] + place * STEP_WORDS


def _with_next(sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of each step and the next one of its row."""
    follows = np.flatnonzero(rows[1:] == rows[:-1])
    both = sums.copy()
    both[follows] += sums[follows + 1]
    return both


def _passages(hashes: np.ndarray, limits: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and latent vector of every passage of a slice;
    ``limits`` are the rows' first words."""
    rows, starts = _steps(limits)
    if not len(starts):
        return rows, starts, np.zeros((0, RANK), np.float32)
    words = _step_words(_slots(hashes), starts, space.weights)
    return rows, starts, _with_next(_latent(words, len(starts), space.axes), rows)


def _pieces(items: list[Item], space: Space) -> tuple[np.ndarray, np.ndarray]:
    """Item and latent vector of every piece of the items.  A piece has at most
    ``STEP_WORDS`` words, so wherever a copy stands, one passage holds it whole."""
    pieces = [np.array_split(item.words, -(-len(item.words) // STEP_WORDS)) for item in items]
    lengths = [len(piece) for own in pieces for piece in own]
    words = np.concatenate([item.words for item in items])
    return (np.repeat(np.arange(len(items)), [len(own) for own in pieces]),
            _latent(_step_words(_slots(words), np.cumsum([0, *lengths[:-1]]), space.weights), len(lengths), space.axes))


def _word_bits(hashes: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For the benchmark's words from each start to the next, one bit per word hash."""
    known = np.flatnonzero(weights[_slots(hashes)])
    rows = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))[known]
    flags = np.zeros((len(starts), WORD_BITS), dtype=np.uint8)
    flags[rows, (hashes[known] % np.uint64(WORD_BITS)).astype(np.int64)] = 1
    return np.packbits(flags, axis=1).view(np.uint64)


def _surroundings(bits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bits of each passage (two steps) with a step before and after it, within its text."""
    near = bits.copy()
    for shift in (1, 2):
        same = np.flatnonzero(rows[shift:] == rows[:-shift])
        near[same] |= bits[same + shift]
    same = np.flatnonzero(rows[1:] == rows[:-1])
    near[same + 1] |= bits[same]
    return near


def _short_items(own: Words, hashes: np.ndarray, items: list[Item]) -> Iterator[tuple[int, int]]:
    """Row and item number of every short item that a text has word for word.
    One of fewer than ``ANSWER_WORDS`` words counts only as a whole text."""
    for length in {len(item.words) for item in items} - {0}:
        numbers = [i for i, item in enumerate(items) if len(item.words) == length]
        factors = _PLACES[:length]
        keys = np.array([(items[i].words * factors).sum(dtype=np.uint64) for i in numbers])
        starts = np.arange(max(0, len(hashes) - length + 1))
        rows = np.searchsorted(own.rows, starts, side="right") - 1
        fits = starts + length <= own.rows[rows + 1]
        if length < ANSWER_WORDS:
            fits &= np.diff(own.rows)[rows] == length
        starts, rows = starts[fits], rows[fits]
        found = np.zeros(len(starts), np.uint64)
        for place, factor in enumerate(factors):
            found += hashes[starts + place] * factor
        for at in np.flatnonzero(np.isin(found, keys)).tolist():
            yield from ((int(rows[at]), numbers[k]) for k in np.flatnonzero(keys == found[at]).tolist())


def _finder(space: Space, every: list[Item]):
    short = [item for item in every if len(item.words) < 2 * ANSWER_WORDS]
    # An item without words can be nowhere; short ones are found word for word.
    items = [item for item in every if len(item.words) >= 2 * ANSWER_WORDS] or [Item(None, np.zeros(1, np.uint64))]
    owner, targets = _pieces(items, space)
    pieces = [piece for item in items for piece in np.array_split(item.words, -(-len(item.words) // STEP_WORDS))]
    piece_bits = _word_bits(np.concatenate(pieces), np.cumsum([0, *map(len, pieces[:-1])]), space.weights)
    wanted = PARAPHRASED_SHARE * np.bitwise_count(piece_bits).sum(axis=1)
    sizes = np.linalg.norm(targets, axis=1)
    sizes[sizes == 0] = np.inf
    shares = (targets / (sizes * CANDIDATE_SHARE)[:, None]).T
    leak = pa.struct([("item_id", pa.int64()), ("share", pa.float64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], 1 << 19):
                size = part.last - part.first
                own = words_of(part, PUNCTUATION)
                hashes = own.hashes()
                rows, starts, vectors = _passages(hashes, own.rows, space)
                near_bits = _surroundings(_word_bits(hashes, starts, space.weights), rows)
                leaks: list[dict] = [{} for _ in range(size)]
                lengths = np.linalg.norm(vectors, axis=1)
                lengths[lengths == 0] = np.inf
                for first in range(0, len(rows), 512):
                    # Against the smaller of both vectors, other words of the passage do not lower the share.
                    close = vectors[first:first + 512] @ shares >= np.minimum(lengths[first:first + 512, None], sizes)
                    near = np.stack(np.divmod(np.flatnonzero(close), len(sizes)), axis=1)
                    # Most candidates share only common words; the bits miss none of a piece's words.
                    held = np.bitwise_count(near_bits[first + near[:, 0]] & piece_bits[near[:, 1]]).sum(axis=1)
                    for passage, target in near[held >= wanted[near[:, 1]]].tolist():
                        row, item = rows[first + passage], items[owner[target]]
                        reach = len(item.words)
                        start = starts[first + passage]
                        text = hashes[max(own.rows[row], start - reach):
                                      min(own.rows[row + 1], start + 2 * STEP_WORDS + reach)]
                        share = _is_leak(text, item.words)
                        if share:
                            leaks[row][owner[target]] = max(share, leaks[row].get(owner[target], 0))
                for row, item in _short_items(own, hashes, short):
                    leaks[row][len(items) + item] = 1.0
                yield pa.RecordBatch.from_arrays([
                    batch["record"].slice(part.first, size),
                    pa.array([[{"item_id": (items + short)[i].item_id, "share": share} for i, share in sorted(row.items())]
                              for row in leaks], pa.list_(leak))], ["record", "leaks"])
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the items of ``benchmark (item_id, text)`` that ``docs (doc_id, text)`` contain.

    Returns the columns of ``docs`` with ``leaks``, an array of ``item_id`` and
    ``share`` (of the item's words that the text has in order), in place of a
    column of that name; it is empty for clean documents.  Null and empty texts
    are clean.  Items under ``2 * ANSWER_WORDS`` words are leaks only word for word,
    and those under ``ANSWER_WORDS`` only as a whole text.  Repeated items are each
    reported.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = [c for c in docs.columns if c.lower() != "leaks"]
    docs = docs.select(F.struct(*kept).alias("record"), F.col("doc_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = benchmark.count() // BLOCK_ITEMS + 1
    space = fit_space(docs.select("doc_id", "text"), benchmark)
    found = docs.select(F.struct("record", F.expr(f"CAST(array() AS {_LEAKS})").alias("leaks")).alias("record"), "text")
    kind = found.schema["record"].dataType.simpleString()
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [Item(row.item_id, words) for row, words in zip(rows, _item_words([row.text for row in rows]))]
        if items:
            found = found.mapInArrow(_finder(space, items), f"record {kind}, leaks {_LEAKS}").select(
                F.struct("record.record", F.concat("record.leaks", "leaks").alias("leaks")).alias("record"),
                F.col("record.record.text").cast("string").alias("text"))
    return found.select("record.record.*", "record.leaks")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of ``benchmark``, one row for each document and item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = benchmark_leaks(docs, read_table(spark, root, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))
