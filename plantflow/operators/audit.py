"""Data-quality checks of uploads and periods; each returns a table of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.parsing import coerce_number, parse_day, strip_blanks
from plantflow.operators import sheets as S


class DuplicateKeyError(ValueError):
    """Raised by a strict audit when a key occurs on more than one row."""


def audit_duplicate_keys(rows: DataFrame, keys=("plant_id", "sheet", "day"),
                         strict: bool = False) -> DataFrame:
    """Keys seen on more than one row with a day, with row and file counts.

    ``strict`` fails the job when any key repeats; otherwise it only reports.
    """
    out = (rows.filter(F.col("day").isNotNull())
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("file_id").alias("n_files"))
           .filter(F.col("n_rows") > 1))
    if strict and not out.isEmpty():
        raise DuplicateKeyError(f"repeated keys {list(keys)}")
    return out


def assert_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Raises when ``keys`` repeat in ``df``; returns ``df`` unchanged."""
    dup = df.groupBy(*keys).count().filter("count > 1")
    if not dup.isEmpty():
        raise DuplicateKeyError(f"repeated keys {keys}")
    return df


def _mapping_per_file(files: DataFrame, column_map: DataFrame,
                      include_day: bool) -> DataFrame:
    """Every file paired with every column-map pair of the configuration.

    The map is a hand-edited table of a few dozen rows; it is read to the
    driver once and fanned out per file with ``explode``, so the output grows
    only with the number of files.
    """
    mapping = S.mapping_by_sheet(column_map) if not include_day else (
        column_map.withColumn("map_sheet", S.section_sheet("section"))
        .filter(F.col("map_sheet").isNotNull()))
    rows = mapping.select("section", "source", "target", "map_sheet").distinct().collect()
    pairs = F.array(*[F.struct(F.lit(r["section"]).alias("section"),
                               F.lit(r["source"]).cast("string").alias("source"),
                               F.lit(r["target"]).alias("target"),
                               F.lit(r["map_sheet"]).alias("sheet")) for r in rows])
    return (files.select("file_id", "plant_id", F.explode(pairs).alias("m"))
            .select("file_id", "plant_id", "m.section", "m.source", "m.target", "m.sheet"))


def audit_missing_columns(catalog: DataFrame, column_map: DataFrame) -> DataFrame:
    """Mapped sources (non-null) that a file's sheet has no column for; a
    sheet absent from the file reports all of its sources."""
    files = catalog.select("file_id", "plant_id").distinct()
    wanted = _mapping_per_file(files, column_map, include_day=True).filter(
        F.col("source").isNotNull())
    names = catalog.select("file_id", "sheet", F.col("name").alias("source"))
    return (wanted.join(names, ["file_id", "sheet", "source"], "left_anti")
            .select("file_id", "plant_id", "section", "source", "target"))


def audit_all_null(cells: DataFrame, column_map: DataFrame) -> DataFrame:
    """Mapped targets without any number in a file's dated data rows.

    ``reason`` is ``missing`` when the source names no column (or is NULL),
    ``empty`` when the column exists but holds no number.
    """
    catalog = S.column_catalog(cells)
    files = catalog.select("file_id", "plant_id").distinct()
    wanted = _mapping_per_file(files, column_map, include_day=False)
    row = Window.partitionBy("file_id", "sheet", "row_ord")
    named = S.named_data_cells(cells)
    dated = (named
             .withColumn("day", parse_day(F.max(F.when(F.col("position") == 0, F.col("value")))
                                          .over(row)))
             .filter(F.col("day").isNotNull() & (F.col("position") >= 1)))
    filled = (dated.groupBy("file_id", "sheet", "name")
              .agg(F.max(coerce_number(F.col("value")).isNotNull()).alias("has_number"))
              .withColumnRenamed("name", "source"))
    names = catalog.select("file_id", "sheet", F.col("name").alias("source"),
                           F.lit(True).alias("found"))
    checked = (wanted
               .join(names, ["file_id", "sheet", "source"], "left")
               .join(filled, ["file_id", "sheet", "source"], "left"))
    reason = (F.when(F.col("found").isNull(), F.lit("missing"))
              .when(F.coalesce(F.col("has_number"), F.lit(False)) == F.lit(False), F.lit("empty")))
    return (checked.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("file_id", "plant_id", "section", "target", "reason"))


def audit_min_span(rows: DataFrame, threshold: float, by=("plant_id",)) -> DataFrame:
    """Per group: first and last day, months between them and whether they
    reach ``threshold``.  Months count whole when both days share the day of
    month or are both month ends, else the day difference counts in 31sts."""
    return (rows.groupBy(*by)
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .withColumn("months", F.months_between("last_day", "first_day", False))
            .withColumn("enough", F.col("months") >= F.lit(float(threshold))))


def lost_values(cells: DataFrame, column_map: DataFrame, rows: DataFrame) -> DataFrame:
    """Cells of mapped columns, on dated rows, whose text is not a number:
    file_id, plant_id, sheet, row_ord, target and text.  A cell that two targets
    read is listed for each.  ``rows`` are the uploads' :func:`~plantflow.operators.sheets.data_rows`."""
    mapping = S.mapping_by_sheet(column_map).select(F.col("map_sheet").alias("sheet"), F.col("source").alias("name"), "target")
    dated = rows.where("day IS NOT NULL").select("file_id", "sheet", "row_ord")
    text = F.col("value")
    return (S.named_data_cells(cells).where(F.col("position") >= 1)
            .where((strip_blanks(text) != "") & coerce_number(text).isNull())
            .join(mapping, ["sheet", "name"]).join(dated, ["file_id", "sheet", "row_ord"], "left_semi")
            .select("file_id", "plant_id", "sheet", "row_ord", "target", text.alias("text")))


def upload_report(cells: DataFrame, column_map: DataFrame, rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row per uploaded file: what arrived, what other rows replaced and what was lost.

    ``rows`` are the uploads' data rows and ``quarantine`` holds what was set aside
    (a null target marks a whole row), so the report counts what the quarantine
    holds.
    """
    chosen = S.dedup_first_row(rows).groupBy("file_id").agg(F.count("*").alias("chosen"))
    catalog = S.column_catalog(cells)
    counts = {
        "missing_sources": audit_missing_columns(catalog, column_map),
        "empty_targets": audit_all_null(cells, column_map),
        "lost_values": quarantine.where("target IS NOT NULL"),
        "undated_rows": quarantine.where("target IS NULL"),
        "data_rows": rows,
    }
    report = cells.groupBy("file_id").agg(F.first("plant_id").alias("plant_id")).join(chosen, "file_id", "left")
    for name, found in counts.items():
        report = report.join(found.groupBy("file_id").agg(F.count("*").alias(name)), "file_id", "left")
    report = report.na.fill(0, ["chosen", *counts])
    return report.select("file_id", "plant_id", "data_rows", "undated_rows",
                         F.expr("data_rows - undated_rows - chosen").alias("replaced_rows"),
                         "missing_sources", "empty_targets", "lost_values")
