"""Export of the analysis table as per-period, per-plant CSV folders and
reading them back."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.operators import sheets as S
from plantflow.plans import daily_table as D
from plantflow.sources.period_csv import read_period_csv, read_range_csv, write_period_csv, write_range_csv
from plantflow.sources.tables import fresh_path, read_table


def column_units(spark: SparkSession, root: str) -> dict[str, str]:
    """Unit of every analysis column: the latest upload's unit of its mapped
    source column, and the fixed units of derived and weather columns.

    One unit per column (a few dozen rows), so it is read to the driver.
    """
    cells = read_table(spark, root, "sheet_cells")
    uploads = cells.select("file_id", "uploaded_at").distinct()
    units = S.sheet_units(cells).filter(F.col("unit").isNotNull())
    mapping = S.mapping_by_sheet(read_table(spark, root, "column_map")).select(
        F.col("map_sheet").alias("sheet"), F.col("source").alias("name"), "target")
    latest = (units.join(F.broadcast(mapping), ["sheet", "name"]).join(uploads, "file_id")
              .groupBy("target")
              .agg(F.max_by("unit", F.struct("uploaded_at", "file_id")).alias("unit")))
    out = {r["target"]: r["unit"] for r in latest.collect()}
    out.update(D.DERIVED_UNITS)
    return out


def period_csv_export(spark: SparkSession, root: str, path: str | None = None,
                      as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Write the analysis table as CSV folders; one row per folder written."""
    table = D.daily_plant_table(spark, root, as_of).drop("station_id")
    target = path or fresh_path(spark, "period_csv")
    return write_period_csv(table, column_units(spark, root), target)


def period_csv_read(spark: SparkSession, root: str, path: str | None = None,
                    as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Read exported folders back into typed analysis rows.

    Without ``path``, exports the fleet's table to a fresh folder first.
    """
    if path is None:
        path = fresh_path(spark, "period_csv")
        period_csv_export(spark, root, path, as_of)
    rows, _ = read_period_csv(spark, path)
    return rows


def period_csv_units(spark: SparkSession, root: str, path: str | None = None,
                     as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """The units lines of exported folders, as (variable, unit).

    Without ``path``, exports the fleet's table to a fresh folder first.
    """
    if path is None:
        path = fresh_path(spark, "period_csv")
        period_csv_export(spark, root, path, as_of)
    _, units = read_period_csv(spark, path)
    return units


def plant_units(spark: SparkSession, root: str) -> DataFrame:
    """(plant_id, variable, unit): the unit of every mapped measure in the plant's
    latest upload that states one, and the fixed units of the other measures."""
    cells = read_table(spark, root, "sheet_cells")
    uploads = cells.select("file_id", "plant_id", "uploaded_at").distinct()
    mapping = S.mapping_by_sheet(read_table(spark, root, "column_map")).select(
        F.col("map_sheet").alias("sheet"), F.col("source").alias("name"), F.col("target").alias("variable"))
    mapped = (S.sheet_units(cells).where("unit IS NOT NULL").join(mapping, ["sheet", "name"]).join(uploads, "file_id")
              .groupBy("plant_id", "variable").agg(F.max_by("unit", F.struct("uploaded_at", "file_id")).alias("unit")))
    fixed = F.explode(F.create_map(*[F.lit(x) for pair in D.DERIVED_UNITS.items() for x in pair])).alias("variable", "unit")
    return (mapped.where(~F.col("variable").isin(*D.DERIVED_UNITS))
            .unionByName(uploads.select("plant_id").distinct().select("plant_id", fixed)))


def custom_range_export(spark: SparkSession, root: str, start: str = "15/06/2018", end: str = "30/06/2022",
                        period: str = defaults.PERIOD, as_of: datetime.date = defaults.AS_OF,
                        path: str | None = None) -> DataFrame:
    """Write the analysis days from ``start`` to ``end`` (day first, both included)
    as one CSV per plant with its own units, and read them back.

    Each range has its own folder under ``path``, so a rerun replaces that range's
    files alone.  A date that cannot be read fails the job; a start after the end
    gives no files.
    """
    first, last = (datetime.datetime.strptime(text, "%d/%m/%Y").date() for text in (start, end))
    rows = D.period_rows(spark, root, period, as_of).drop("station_id").where(F.col("day").between(F.lit(first), F.lit(last)))
    folder = f"{path or fresh_path(spark, 'range_csv')}/range={first}_{last}"
    write_range_csv(rows, plant_units(spark, root), folder)
    return read_range_csv(spark, folder, [c for c in rows.columns if c not in ("plant_id", "day")])
