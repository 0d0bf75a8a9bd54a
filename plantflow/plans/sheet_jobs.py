"""Jobs over the uploaded workbook cells: layouts, names, units, parsing,
row choice and the data-quality audits of each upload.

Every job takes ``(spark, root)``, ``root`` being the folder of the fleet's
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.parsing import coerce_number
from plantflow.operators import audit as A
from plantflow.operators import sheets as S
from plantflow.sources.tables import fresh_path, materialize, read_table


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data cells of every sheet, after its layout, with the row's date text."""
    return S.sheet_rows(_cells(spark, root))


def parse_day(spark: SparkSession, root: str) -> DataFrame:
    """Every data row's date text and parsed day (NULL when unreadable)."""
    return (S.data_rows(_cells(spark, root))
            .select("file_id", "sheet", "row_ord", "date_text", "day"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every data cell's text and its number (NULL unless plain decimal text)."""
    return (S.sheet_rows(_cells(spark, root))
            .select("file_id", "sheet", "row_ord", "position", "value",
                    coerce_number(F.col("value")).alias("number")))


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Unique column names of every uploaded sheet, by position."""
    return S.column_catalog(_cells(spark, root))


def sheet_units(spark: SparkSession, root: str) -> DataFrame:
    """Unit of every named column of every uploaded sheet."""
    return S.sheet_units(_cells(spark, root))


def select_mapped(spark: SparkSession, root: str) -> DataFrame:
    """Mapped target values (as text) of every data row of every section."""
    return S.select_mapped(_cells(spark, root), read_table(spark, root, "column_map"))


def dedup_first_row(spark: SparkSession, root: str) -> DataFrame:
    """The chosen row per (plant, sheet, day) and how many rows competed."""
    return S.dedup_first_row(S.data_rows(_cells(spark, root)))


def align_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Plant days present in all three sheets with each sheet's chosen row."""
    return S.align_sheets(dedup_first_row(spark, root))


def audit_duplicate_keys(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """(plant, sheet, day) keys seen on more than one data row."""
    return A.audit_duplicate_keys(S.data_rows(_cells(spark, root)), strict=strict)


def audit_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Mapped source columns an uploaded sheet does not have."""
    cells = _cells(spark, root)
    return A.audit_missing_columns(S.column_catalog(cells), read_table(spark, root, "column_map"))


def audit_all_null(spark: SparkSession, root: str) -> DataFrame:
    """Mapped columns without a single number in an upload."""
    cells = _cells(spark, root)
    return A.audit_all_null(cells, read_table(spark, root, "column_map"))


def upload_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Intake report of every uploaded file.

    The lost values and the rows without a readable day are written to the table
    ``quarantine`` (a fresh folder when not given), each with its file, sheet, row,
    target and text, and the report counts them there.
    """
    cells, column_map = _cells(spark, root), read_table(spark, root, "column_map")
    path = quarantine or fresh_path(spark, "upload_quarantine")
    rows = materialize(S.data_rows(cells))
    undated = rows.where("day IS NULL").select("file_id", "plant_id", "sheet", "row_ord", F.lit(None).cast("string").alias("target"),
                                               F.col("date_text").alias("text"))
    A.lost_values(cells, column_map, rows).unionByName(undated).write.mode("overwrite").parquet(path)
    return A.upload_report(cells, column_map, rows, spark.read.parquet(path))
