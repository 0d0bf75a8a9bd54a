"""Language of web pages by fusing several kinds of evidence.

A page's text, its declared markup language and the language code in its path
each give a likelihood for every language.  What a host, its site and its
address suffix mostly publish gives the prior: counts from a first pass over
all pages, each level smoothed by the one above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.storage import stored
from plantflow.llm.text_arrays import WHITE_SPACE, BytePrefixes, text_slices
from plantflow.runtime import ship_package
from plantflow.sources.tables import read_table

# Most labelled documents of a language that the text model is fitted to.
MOST_TRAINING_ROWS = 1500
GRAM_BYTES = 3
GRAM_BITS = 14
# Neighbouring grams repeat each other's evidence, and a long text is no surer than this many.
GRAM_EVIDENCE = 0.2
MOST_GRAMS = 500
# Chance that a declaration or a path code, where given, names another language.
WRONG_DECLARATION = 0.1
WRONG_PATH = 0.1
# Pages that the next wider level counts for when a host's or site's own are few.
PRIOR_PAGES = 10.0


def _gram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and hashed grams of every text; grams never cross texts."""
    for part in text_slices(texts):
        if len(part.data) < GRAM_BYTES:
            yield from ((row, np.zeros(0, np.int64)) for row in range(part.first, part.last))
            continue
        letters = np.where(WHITE_SPACE[part.data], 0x20, part.data).astype(np.uint8)
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
        grams = (BytePrefixes(letters).hashes(np.arange(len(letters) - GRAM_BYTES + 1), GRAM_BYTES)
                 >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
        for row, (start, end) in enumerate(zip(part.limits[:-1], part.limits[1:]), part.first):
            yield row, grams[start:max(start, end - GRAM_BYTES + 1)]


def _count_grams(group: pa.Table) -> pa.Table:
    total = np.ones(1 << GRAM_BITS)
    for _, grams in _gram_counts(group["text"].combine_chunks()):
        total += np.bincount(grams, minlength=len(total))
    return pa.table({"lang": [group["lang"][0].as_py()], "logs": [np.log(total / total.sum()).tolist()]})


def text_model(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log chance of every letter gram in each language of ``docs (text, lang)``."""
    ship_package(docs.sparkSession)
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    languages = sorted(row.lang for row in docs.select("lang").distinct().collect())
    sample = None
    for lang in languages:
        rows = docs.where(F.col("lang") == lang).limit(MOST_TRAINING_ROWS)
        sample = rows if sample is None else sample.union(rows)
    if sample is None:
        return {}
    counted = sample.groupBy("lang").applyInArrow(_count_grams, "lang string, logs array<double>")
    return {row.lang: np.array(row.logs) for row in counted.collect()}


def _text_evidence(model: dict[str, np.ndarray]):
    table = np.stack([model[lang] for lang in sorted(model)])

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.zeros((len(batch), len(table)))
            for row, grams in _gram_counts(batch["visible"]):
                if len(grams):
                    logs[row] = table[:, grams].mean(axis=1) * min(len(grams), MOST_GRAMS) * GRAM_EVIDENCE
            yield pa.RecordBatch.from_arrays([batch["record"], pa.array(list(logs), pa.list_(pa.float64()))],
                                             ["record", "text_logs"])
    return evidence


def visible_text(html: Column) -> Column:
    """Markup without scripts, styles, comments, navigation and tags."""
    text = F.regexp_replace(html, r"(?is)<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", " "), r"&#?\w+;", " ")


def _declared(value: Column, languages: list[str], wrong: float) -> list[Column]:
    """Log chance of a declared code under each language; an unknown or missing code says nothing."""
    spread = wrong / max(1, len(languages) - 1)
    return [F.when(value.isin(languages), F.when(value == lang, F.lit(float(np.log(1 - wrong))))
                   .otherwise(F.lit(float(np.log(spread))))).otherwise(F.lit(0.0)) for lang in languages]


def _chances(logs: list[Column]) -> Column:
    """Normalised chances of the log evidence, largest first scaled to 1 to stay in range."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    return F.array(*(F.exp(x - top) for x in logs))


def _host_priors(counts: DataFrame, size: int) -> DataFrame:
    """Prior chances of the languages on every host, smoothed by its site, that by
    its address suffix, and that by all pages."""
    def summed(*keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.array(*(F.sum(F.col("pages")[i]) for i in range(size))).alias("own"))

    def smoothed(level: DataFrame, keys: list[str], wider: DataFrame | None, above: list[str]) -> DataFrame:
        even = F.array(*[F.lit(1.0 / size)] * size).alias("wider")
        level = level.select("*", even) if wider is None else level.join(
            wider.withColumnRenamed("prior", "wider"), above)
        total = F.aggregate("own", F.lit(0.0), lambda a, x: a + x)
        return level.withColumn("total", total).select(*keys, F.zip_with(
            "own", "wider", lambda own, w: (own + w * PRIOR_PAGES) / (F.col("total") + PRIOR_PAGES)).alias("prior"))

    everywhere = smoothed(summed().where("own[0] IS NOT NULL"), [], None, [])
    suffixes = smoothed(summed("suffix").withColumn("all", F.lit(1)), ["suffix"],
                        everywhere.withColumn("all", F.lit(1)), ["all"])
    sites = smoothed(summed("suffix", "site"), ["suffix", "site"], suffixes, ["suffix"])
    return smoothed(summed("suffix", "site", "host"), ["host"], sites, ["suffix", "site"])


def page_languages(pages: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add to ``pages (url, html)`` the columns ``lang``, its ``probability`` and the
    declared ``markup_lang``, in place of columns of those names.

    Null or empty markup leaves the other evidence, and a page without any gets
    its prior.  Pages without a host share one.  Repeated pages count each time
    in the priors.  Without a text model every language is null.
    """
    spark = pages.sparkSession
    ship_package(spark)
    new = ("lang", "probability", "markup_lang")
    kept = [c for c in pages.columns if c.lower() not in new]
    if not model:
        return pages.select(*kept, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("markup_lang"))
    languages = sorted(model)
    url, html = F.coalesce(F.col("url").cast("string"), F.lit("")), F.coalesce(F.col("html").cast("string"), F.lit(""))
    code = r"(?i)^([a-z]{2,3})(?:[-_]|$)"
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))
    markup = F.lower(F.regexp_extract(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1), code, 1))
    path = F.lower(F.regexp_extract(url, r"^[^?#]*?//[^/?#]*/([A-Za-z]{2})(?:/|$)", 1))
    rows = pages.select(F.struct(F.struct(*kept).alias("page"), host.alias("host"), markup.alias("markup"),
                                 path.alias("path")).alias("record"), visible_text(html).alias("visible"))
    seen = rows.mapInArrow(_text_evidence(model), f"record {rows.schema['record'].dataType.simpleString()}, "
                           "text_logs array<double>").select("record.*", "text_logs")
    said = zip(_declared(F.col("markup"), languages, WRONG_DECLARATION), _declared(F.col("path"), languages, WRONG_PATH))
    logs = [F.col("text_logs")[i] + a + b for i, (a, b) in enumerate(said)]
    site = F.when(F.size(F.split("host", r"\.")) > 2, F.substring_index("host", ".", -2)).otherwise(F.col("host"))
    seen = stored(seen.select("page", "markup", "host", site.alias("site"), F.substring_index("host", ".", -1).alias("suffix"),
                              _chances(logs).alias("chances")), "page_evidence")
    total = F.aggregate("chances", F.lit(0.0), lambda a, x: a + x)
    counts = stored(seen.withColumn("total", total).groupBy("suffix", "site", "host").agg(
        F.array(*(F.sum(F.col("chances")[i] / F.col("total")) for i in range(len(languages)))).alias("pages")), "host_pages")
    weighed = F.zip_with("chances", "prior", lambda chance, prior: chance * prior)
    best = seen.join(_host_priors(counts, len(languages)), "host").withColumn("weighed", weighed)
    place = F.array_position("weighed", F.array_max("weighed")).cast("int")
    probability = F.array_max("weighed") / F.aggregate("weighed", F.lit(0.0), lambda a, x: a + x)
    return best.select("page.*", F.element_at(F.array(*map(F.lit, languages)), place).alias("lang"),
                       probability.alias("probability"), F.nullif("markup", F.lit("")).alias("markup_lang"))


def languages_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of ``pages``, with a text model from ``documents``."""
    model = text_model(read_table(spark, root, "documents"))
    return page_languages(read_table(spark, root, "pages"), model).select(
        "page_id", "url", "lang", "probability", "markup_lang")
