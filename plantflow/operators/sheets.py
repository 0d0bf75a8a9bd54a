"""Workbook cells to sheet rows, column names, units and mapped values.

A workbook upload arrives as one row per non-empty cell
``(file_id, plant_id, sheet, row_ord, col_ord, value, uploaded_at)``.  Each
sheet has a fixed layout (header row, units row, first data row and a number of
leading columns to drop); after dropping the leading columns, position 0 holds
the row's date.

All per-file work (names, units, date text) is done with windows partitioned by
``file_id`` first: a file is one plant-month, so its group is bounded by the
sheet's size however large the fleet grows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.parsing import coerce_number, parse_day, strip_blanks


@dataclass(frozen=True)
class SheetLayout:
    header: int
    units: int
    first_data: int
    leading: int


# Layout of each sheet, as 0-based sheet rows, and its leading columns to drop.
LAYOUTS = {
    "ops": SheetLayout(header=3, units=2, first_data=6, leading=0),
    "instruments": SheetLayout(header=4, units=6, first_data=7, leading=2),
    "lab": SheetLayout(header=4, units=3, first_data=7, leading=0),
}

# Sheet each column-mapping section reads.
SECTION_SHEETS = {
    "influent": "ops",
    "bioreactor": "ops",
    "sludge": "ops",
    "kiln": "ops",
    "effluent": "ops",
    "power": "ops",
    "instruments": "instruments",
    "lab": "lab",
}

SHEETS = tuple(LAYOUTS)


def layout_value(sheet: str, field: str) -> Column:
    """Per-row layout number of the sheet named in column ``sheet`` (NULL for
    an unknown sheet)."""
    cases = " ".join(f"WHEN '{name}' THEN {getattr(layout, field)}"
                     for name, layout in LAYOUTS.items())
    return F.expr(f"CASE `{sheet}` {cases} END")


def section_sheet(section: str) -> Column:
    """Sheet read by the mapping section named in column ``section``."""
    cases = " ".join(f"WHEN '{name}' THEN '{sheet}'" for name, sheet in SECTION_SHEETS.items())
    return F.expr(f"CASE `{section}` {cases} END")


def positioned(cells: DataFrame) -> DataFrame:
    """Cells of known sheets with ``position`` = col_ord minus leading columns."""
    return (cells
            .filter(F.col("sheet").isin(*SHEETS))
            .select("*",
                    (F.col("col_ord") - layout_value("sheet", "leading")).alias("position"),
                    (F.col("row_ord") == layout_value("sheet", "header")).alias("is_header"),
                    (F.col("row_ord") == layout_value("sheet", "units")).alias("is_units"),
                    (F.col("row_ord") >= layout_value("sheet", "first_data")).alias("is_data")))


def sheet_rows(cells: DataFrame) -> DataFrame:
    """Data cells at position >= 1, each paired with its row's date text.

    Summary and junk rows are kept; parsing is left to later steps.
    """
    data = positioned(cells).filter(F.col("is_data") & (F.col("position") >= 0))
    row = Window.partitionBy("file_id", "sheet", "row_ord")
    return (data
            .withColumn("date_text",
                        F.max(F.when(F.col("position") == 0, F.col("value"))).over(row))
            .filter(F.col("position") >= 1)
            .select("file_id", "plant_id", "sheet", "row_ord", "position", "value",
                    "date_text"))


def data_rows(cells: DataFrame) -> DataFrame:
    """One row per data row of a sheet: its date text and parsed day.

    A data row is a row at or below the sheet's first data row with a cell at
    position 0 or later; its date cell may be absent.
    """
    data = positioned(cells).filter(F.col("is_data") & (F.col("position") >= 0))
    return (data
            .groupBy("file_id", "sheet", "row_ord")
            .agg(F.first("plant_id").alias("plant_id"),
                 F.first("uploaded_at").alias("uploaded_at"),
                 F.max(F.when(F.col("position") == 0, F.col("value"))).alias("date_text"))
            .withColumn("day", parse_day(F.col("date_text"))))


def choice_order() -> Column:
    """Order of preference among rows of one key: latest upload, then larger
    file id (a later upload corrects an earlier one), then first row in the
    sheet."""
    return F.struct(F.col("uploaded_at"), F.col("file_id"), -F.col("row_ord"))


def dedup_first_row(rows: DataFrame) -> DataFrame:
    """Chosen whole row per (plant_id, sheet, day) among rows with a day.

    An aggregate (``max_by``), not a window: the partial aggregation combines
    repeated keys on the map side, so a plant-day uploaded many times does not
    travel whole to one task.
    """
    chosen = F.max_by(F.struct("file_id", "row_ord"), choice_order())
    return (rows
            .filter(F.col("day").isNotNull())
            .groupBy("plant_id", "sheet", "day")
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("n_candidates"))
            .select("plant_id", "sheet", "day", "c.file_id", "c.row_ord", "n_candidates"))


def _unique_names(cols: DataFrame) -> DataFrame:
    """Adds ``name``: repeats of a raw name become ``X.1``, ``X.2``; blanks
    become ``Unnamed: <col_ord>``.  Input: one or more rows per
    (file_id, sheet, position) with ``raw`` and ``col_ord``."""
    raw = F.col("raw")
    blank = raw.isNull() | (strip_blanks(raw) == "")
    same = Window.partitionBy("file_id", "sheet", "raw").orderBy("position")
    occurrence = F.dense_rank().over(same) - 1
    return (cols
            .withColumn("raw", F.when(blank, F.lit(None)).otherwise(raw))
            .withColumn("occurrence", F.when(F.col("raw").isNotNull(), occurrence))
            .withColumn("name",
                        F.when(F.col("raw").isNull(),
                               F.concat(F.lit("Unnamed: "), F.col("col_ord").cast("string")))
                        .when(F.col("occurrence") == 0, F.col("raw"))
                        .otherwise(F.concat(F.col("raw"), F.lit("."),
                                            F.col("occurrence").cast("string")))))


def column_catalog(cells: DataFrame) -> DataFrame:
    """Ordered column names of every uploaded sheet.

    A sheet's columns are positions 0 to its largest position; names follow
    the header row, made unique as spreadsheet readers do.
    """
    p = positioned(cells).filter(F.col("position") >= 0)
    extent = (p.groupBy("file_id", "plant_id", "sheet")
              .agg(F.max("position").alias("max_pos"))
              .select("file_id", "plant_id", "sheet",
                      F.explode(F.sequence(F.lit(0), F.col("max_pos"))).alias("position")))
    headers = (p.filter("is_header")
               .groupBy("file_id", "sheet", "position")
               .agg(F.max("value").alias("raw")))
    cols = (extent.join(headers, ["file_id", "sheet", "position"], "left")
            .withColumn("col_ord", F.col("position") + layout_value("sheet", "leading")))
    return (_unique_names(cols)
            .select("file_id", "plant_id", "sheet", "position", "name"))


def sheet_units(cells: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Unit of every named column except the date, from the sheet's units row."""
    if catalog is None:
        catalog = column_catalog(cells)
    units = (positioned(cells).filter(F.col("is_units") & (F.col("position") >= 1))
             .groupBy("file_id", "sheet", "position")
             .agg(F.max("value").alias("u")))
    u = strip_blanks(F.col("u"))
    return (catalog.filter(F.col("position") >= 1)
            .join(units, ["file_id", "sheet", "position"], "left")
            .select("file_id", "sheet", "position", "name",
                    F.when(u != "", u).alias("unit")))


def mapping_by_sheet(column_map: DataFrame) -> DataFrame:
    """Column-map pairs with the sheet their section reads; the date pair is
    left out."""
    return (column_map
            .filter(F.col("target") != "day")
            .withColumn("map_sheet", section_sheet("section"))
            .filter(F.col("map_sheet").isNotNull()))


def named_data_cells(cells: DataFrame) -> DataFrame:
    """Data cells (position >= 0) with their column's unique name.

    Everything is computed inside one file partition: the column's header
    text, the occurrence of repeated names and the row's date text.
    """
    p = (positioned(cells)
         .filter((F.col("position") >= 0) & (F.col("is_header") | F.col("is_data")))
         .repartition("file_id"))
    col = Window.partitionBy("file_id", "sheet", "position")
    raw = F.max(F.when(F.col("is_header"), F.col("value"))).over(col)
    named = _unique_names(p.withColumn("raw", raw))
    return named.filter("is_data")


def mapped_targets_of(column_map: DataFrame) -> Column:
    """Map from ``<sheet>: <source>`` to the targets that read the column.  The column
    map is configuration of a few dozen rows, so it becomes a constant."""
    found = {}
    mapping = mapping_by_sheet(column_map).filter(F.col("source").isNotNull())
    for r in mapping.select("map_sheet", "source", "target").distinct().collect():
        found.setdefault(f"{r['map_sheet']}: {r['source']}", []).append(r["target"])
    return F.from_json(F.lit(json.dumps(found)), "map<string,array<string>>")


def mapped_data_cells(cells: DataFrame, column_map: DataFrame) -> DataFrame:
    """Date cells (position 0) and mapped data cells, with the ``targets`` that read them.

    An index of each sheet's columns is built from the header rows alone; the data
    cells look their column up there, so no cell is sorted and the shuffle by file
    and sheet also serves later steps per sheet row.  The index holds one row per
    uploaded sheet, a small part of the sheet's cells, and is hashed per partition.
    """
    targets = mapped_targets_of(column_map)

    def reading(name):
        return F.try_element_at(targets, F.concat(F.col("sheet"), F.lit(": "), name))

    p = positioned(cells).filter(F.col("position") >= 0)
    header_rows = sorted({layout.header for layout in LAYOUTS.values()})
    headers = (p.filter(F.col("row_ord").isin(*header_rows) & F.col("is_header"))
               .repartition("file_id", "sheet")
               .groupBy("file_id", "sheet", "position")
               .agg(F.max("value").alias("raw"), F.max("col_ord").alias("col_ord")))
    none = F.array().cast("array<string>")
    index = (_unique_names(headers)
             .select("file_id", "sheet", F.struct("position", F.coalesce(reading(F.col("name")), none)).alias("column"))
             .groupBy("file_id", "sheet").agg(F.map_from_entries(F.collect_list("column")).alias("columns")))
    # A column without a header cell goes by its place.
    unnamed = reading(F.concat(F.lit("Unnamed: "), F.col("col_ord").cast("string")))
    return (p.filter("is_data").join(index.hint("shuffle_hash"), ["file_id", "sheet"], "left")
            .withColumn("targets", F.coalesce(F.try_element_at("columns", F.col("position")), unnamed))
            .drop("columns")
            .filter((F.col("position") == 0) | (F.size("targets") > 0)))


def select_mapped(cells: DataFrame, column_map: DataFrame) -> DataFrame:
    """Each mapping section's target values, as cell text, for every data row.

    One row per (file, section, data row, target); the value is NULL when the
    source is NULL or names no column of the sheet.
    """
    catalog = column_catalog(cells)
    mapping = mapping_by_sheet(column_map)
    rows = (sheet_rows(cells)
            .select("file_id", "plant_id", "sheet", "row_ord").distinct())
    sheets_present = catalog.select("file_id", "sheet").distinct()
    pairs = (sheets_present
             .join(F.broadcast(mapping), F.col("sheet") == F.col("map_sheet"))
             .select("file_id", "sheet", "section", "source", "target"))
    located = (pairs.join(catalog.select("file_id", "sheet", "position", F.col("name").alias("source")),
                          ["file_id", "sheet", "source"], "left"))
    values = sheet_rows(cells).select("file_id", "sheet", "row_ord", "position", "value")
    return (rows.join(located, ["file_id", "sheet"])
            .join(values, ["file_id", "sheet", "row_ord", "position"], "left")
            .select("file_id", "plant_id", "section", "row_ord", "target", "value"))


def coerce_cells(rows: DataFrame) -> DataFrame:
    """Number of every sheet-row cell: NULL unless plain decimal text."""
    return rows.select("file_id", "sheet", "row_ord", "position", "value",
                       coerce_number(F.col("value")).alias("number"))


def align_sheets(chosen: DataFrame) -> DataFrame:
    """(plant_id, day) present in all three sheets, with each sheet's chosen row.

    Takes ``dedup_first_row`` output.  Pivoting the three sheets inside one
    aggregate replaces a three-way join: one shuffle on (plant_id, day).
    """
    aggs = []
    for s in SHEETS:
        aggs.append(F.max(F.when(F.col("sheet") == s, F.col("file_id"))).alias(f"{s}_file_id"))
        aggs.append(F.max(F.when(F.col("sheet") == s, F.col("row_ord"))).alias(f"{s}_row_ord"))
    out = chosen.groupBy("plant_id", "day").agg(*aggs)
    for s in SHEETS:
        out = out.filter(F.col(f"{s}_file_id").isNotNull())
    return out
