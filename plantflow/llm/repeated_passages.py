"""Removal of long byte strings that occur more than once, by bucket refinement.

All positions of a corpus are too many to sort.  As in a suffix array built by
bucket refinement, positions first fall into buckets by a short string and only
buckets with several members are looked at again, by what follows at later
offsets:

1. Every window of ``PASSAGE_BYTES`` is filed under the 40-byte string in it
   with the smallest hash, its anchor.  Equal windows have equal anchors, and
   neighbouring windows mostly share one, so a *run* of windows is one member.
2. Buckets of one run are done: their windows are unique.  Equal runs in a
   bucket repeat each other whole.
3. Only buckets that hold different runs are refined: one copy of each run is
   cut into shorter runs at fixed offsets from the anchor.  What the windows of
   a shorter run have in common is its bucket, and so on down to single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.storage import CODEC, shuffles_dropped, stored
from plantflow.llm.text_arrays import BytePrefixes, mix, text_slices
from plantflow.runtime import ship_package
from plantflow.sources.tables import fresh_path, read_table

PASSAGE_BYTES = 200
ANCHOR_BYTES = 40
# Low bits of an anchor's rank hold its place in the slice, so that ties go to the first.
_PLACE_BITS = 28

_CUT = pa.schema([("text_key", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                  ("n_spans", pa.int64()), ("kept_text", pa.binary()), ("kept_sha256", pa.string())])
_RUN = "start int, windows int, lead int, bucket long, content long"
# Windows of the runs at each refinement; few runs need the next one, so small steps make fewer rows.
WIDTHS = (64, 16, 4, 1)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every full window."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of every text: first window, number of windows, the anchor's
    distance from the first window, and hashes of anchor and content."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            rows = part.last - part.first
            starts = leads = buckets = contents = lengths = np.zeros(0, np.int64)
            limits = np.zeros(rows + 1, np.int64)
            if len(part.data) >= PASSAGE_BYTES:
                prefixes = BytePrefixes(part.data)
                grams = prefixes.hashes(np.arange(len(part.data) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
                place = np.uint64((1 << _PLACE_BITS) - 1)
                ranks = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
                anchor = (_smallest_ahead(ranks, PASSAGE_BYTES - ANCHOR_BYTES + 1) & place).astype(np.int64)
                # Windows that lie in one text, cut where the anchor or the text changes.
                row = np.repeat(np.arange(rows), np.diff(part.limits))[:len(anchor)]
                inside = np.flatnonzero(np.arange(len(anchor)) + PASSAGE_BYTES <= part.limits[row + 1])
                anchor, row = anchor[inside], row[inside]
                first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(row, prepend=-1))
                lengths = np.diff(first, append=len(inside))
                begin, anchor, row = inside[first], anchor[first], row[first]
                whole = prefixes.hashes(begin, lengths + PASSAGE_BYTES - 1)
                shape = ((anchor - begin) * 1024 + lengths).astype(np.uint64)
                contents = mix(whole ^ mix(shape)).view(np.int64)
                buckets = grams[anchor].view(np.int64)
                leads = anchor - begin
                starts = begin - part.limits[row]
                limits = np.searchsorted(row, np.arange(rows + 1))
            names = batch["text_key"].slice(part.first, rows).take(pa.array(np.repeat(np.arange(rows), np.diff(limits))))
            yield _run_rows(names, starts, lengths, leads, buckets, contents)


def _run_rows(names: pa.Array, starts, lengths, leads, buckets, contents) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [names, *(pa.array(x, pa.int32()) for x in (starts, lengths, leads)), pa.array(buckets), pa.array(contents)],
        ["text_key", "start", "windows", "lead", "bucket", "content"])


def _shorter_runs(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the runs asked for into runs of ``width`` windows, counted from the anchor."""
        for batch in batches:
            for part in text_slices(batch["text"]):
                prefixes = BytePrefixes(part.data)
                asked = batch["runs"].slice(part.first, part.last - part.first)
                runs = asked.flatten()
                rows = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
                start, count, lead = (runs.field(c).to_numpy() for c in ("start", "windows", "lead"))
                # Offsets from the anchor run from -PASSAGE_BYTES to 0.
                first = (PASSAGE_BYTES - lead) // width
                pieces = (PASSAGE_BYTES - lead + count - 1) // width - first + 1
                each = np.repeat(np.arange(len(runs)), pieces)
                number = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                anchor = (start + lead)[each]
                begin = np.maximum(start[each], anchor - PASSAGE_BYTES + number * width)
                end = np.minimum((start + count)[each], anchor - PASSAGE_BYTES + (number + 1) * width)
                content = prefixes.hashes(begin + part.limits[rows[each]], end - begin + PASSAGE_BYTES - 1)
                content = mix(content ^ mix(((anchor - begin) * 1024 + end - begin).astype(np.uint64)))
                # The bytes that all windows at these offsets have in common are the new bucket.
                shared = anchor - PASSAGE_BYTES + (number + 1) * width - 1
                inner = prefixes.hashes(shared + part.limits[rows[each]], PASSAGE_BYTES - width + 1)
                names = batch["text_key"].take(pa.array(rows[each] + part.first))
                found = _run_rows(names, begin, end - begin, anchor - begin, inner.view(np.int64), content.view(np.int64))
                yield found.append_column("open", runs.field("open").take(pa.array(each)))
    return cut


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated passages."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        rows, size = [], 0
        for row in range(len(batch)):
            text = np.frombuffer(texts[row].as_py(), dtype=np.uint8)
            change = np.zeros(len(text) + 1, dtype=np.int64)
            spans = batch["spans"][row].values
            if batch["copies"][row].as_py() > 1 and len(text) >= PASSAGE_BYTES:
                change[0] = 1
            elif spans is not None:
                starts = spans.field("start").to_numpy()
                np.add.at(change, starts, 1)
                np.add.at(change, starts + spans.field("windows").to_numpy() + PASSAGE_BYTES - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            kept = text[~removed].tobytes()
            rows.append({"text_key": batch["text_key"][row].as_py(), "n_bytes": len(text),
                         "n_removed": int(removed.sum()),
                         "n_spans": int((removed[1:] & ~removed[:-1]).sum() + removed[:1].sum()),
                         "kept_text": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            size += len(kept)
            if size > 1 << 22 or row == len(batch) - 1:
                yield pa.RecordBatch.from_pylist(rows, _CUT)
                rows, size = [], 0


def _texts_by_key(keyed: DataFrame, path: str) -> DataFrame:
    """The distinct texts with their number of copies, stored in buckets of
    ``text_key`` so that later joins leave them where they are: they do if there
    are as many buckets as shuffle partitions."""
    spark = keyed.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = "texts_" + path.rsplit("/", 1)[-1]
    with shuffles_dropped(spark):
        (keyed.repartition(buckets, "text_key").groupBy("text_key")
         .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
         .write.bucketBy(buckets, "text_key").sortBy("text_key").option("path", path)
         .option("compression", CODEC).saveAsTable(table))
    return spark.table(table)


def without_repeated_passages(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove from each ``text`` every byte that lies in a 200-byte string which
    also starts at another place of the corpus, in the same text or another.

    Returns the other columns of ``docs`` with ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` and, with ``keep_text``,
    ``kept_text`` (bytes: a cut may fall inside a character) in place of columns
    of those names.  All places are judged on the input.  Null texts count as
    empty; texts under 200 bytes stay whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept_text"] * keep_text
    others = [c for c in docs.columns if c.lower() not in ("text", "kept_text", *results)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.struct(*others).alias("record"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("text_key"))
    texts = _texts_by_key(keyed.select("text_key", "text"), fresh_path(spark, "texts"))
    runs = stored(texts.select("text_key", "text").mapInArrow(_runs, f"text_key binary, {_RUN}")
                  .withColumn("open", F.lit(True)), "runs")
    kinds = _kinds(runs)
    spans = stored(_repeated(runs, kinds), "spans")
    for width in WIDTHS:
        runs = _refined(texts, kinds, width)
        kinds = _kinds(runs)
        spans = spans.union(stored(_repeated(runs, kinds), "spans"))
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    cut = texts.join(spans, "text_key", "left").mapInArrow(
        _cut, "text_key binary, n_bytes long, n_removed long, n_spans long, kept_text binary, kept_sha256 string")
    return (keyed.select("record", "text_key").join(cut.select("text_key", *results), "text_key")
            .select("record.*", *results))


def _kinds(runs: DataFrame) -> DataFrame:
    """The different runs of every bucket, how often each occurs, and one place of it."""
    return stored(runs.groupBy("bucket", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("text_key", "start", "windows", "lead", "open")).alias("one")), "kinds")


def _repeated(runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Places of the runs that occur more than once and were not settled before."""
    return runs.where("open").join(kinds.where("times > 1").select("bucket", "content"), ["bucket", "content"]).select(
        "text_key", "start", "windows")


def _refined(texts: DataFrame, kinds: DataFrame, width: int) -> DataFrame:
    """Shorter runs of the buckets in which different runs meet and one is still
    open: it occurs once as a whole, but parts of it may be in the others."""
    unsettled = F.col("one.open") & (F.col("times") == 1)
    buckets = (kinds.groupBy("bucket").agg(F.count("*").alias("kinds"), F.bool_or(unsettled).alias("unsettled"))
               .where("kinds > 1 AND unsettled").select("bucket"))
    asked = (kinds.join(buckets, "bucket").groupBy("one.text_key").agg(F.collect_list(
        F.struct("one.start", "one.windows", "one.lead", unsettled.alias("open"))).alias("runs")))
    return stored(texts.select("text_key", "text").join(asked, "text_key").mapInArrow(
        _shorter_runs(width), f"text_key binary, {_RUN}, open boolean"), "runs")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages leaves of every row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeated_passages(docs, keep_text=False)
