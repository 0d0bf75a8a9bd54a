"""The nightly analysis table: one row per plant and day.

Built from the uploaded workbooks (three sheets per plant-month), the column
mapping, the weather history and the live weather feed:

1. cells are mapped to analysis columns by an index of their sheet's header row
   (one shuffle on file and sheet);
2. each sheet row becomes one row of mapped numbers with its parsed day;
3. per (plant_id, day) the chosen row of each sheet is picked in one
   aggregate, and days missing from any sheet are dropped;
4. loads, ratios and oxygen means are derived;
5. the serving station's weather is attached with a left join;
6. ``daily_plant_table`` tags each day with the named periods containing it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.functions.measures import mass_load, safe_ratio, strict_mean
from plantflow.functions.parsing import coerce_number, parse_day
from plantflow.operators import periods as P
from plantflow.operators import sheets as S
from plantflow.operators import weather as W
from plantflow.sources.tables import read_table

# Columns derived from mapped measures, in table order.
DERIVED = ("inf_so4", "inf_po4p", "inf_ratio_bod5_cod", "bio_in_ratio_bod5_cod",
           "bio_ctl_do_mean_z1", "bio_ctl_do_mean_z2")

# Units of derived and weather columns.
DERIVED_UNITS = {
    "inf_so4": "kg/d",
    "inf_po4p": "kg/d",
    "inf_ratio_bod5_cod": "-",
    "bio_in_ratio_bod5_cod": "-",
    "bio_ctl_do_mean_z1": "mg/l",
    "bio_ctl_do_mean_z2": "mg/l",
    "precip_mm": "mm",
    "temp_tenths": "0.1 C",
    "pres00": "0.1 hPa",
    "pres07": "0.1 hPa",
    "pres13": "0.1 hPa",
    "pres18": "0.1 hPa",
}


def mapped_targets(column_map: DataFrame) -> list[tuple[str, str]]:
    """(sheet, target) of every mapped analysis column, in table order.

    The column map is hand-edited configuration of a few dozen rows, so its
    targets are read to the driver to fix the table's schema.
    """
    order = {s: i for i, s in enumerate(S.SECTION_SHEETS)}
    rows = S.mapping_by_sheet(column_map).select("section", "ord", "target", "map_sheet").collect()
    rows = sorted(rows, key=lambda r: (order[r["section"]], r["ord"]))
    seen, out = set(), []
    for r in rows:
        if r["target"] not in seen:
            seen.add(r["target"])
            out.append((r["map_sheet"], r["target"]))
    return out


def sheet_row_values(cells: DataFrame, column_map: DataFrame,
                     targets: list[tuple[str, str]]) -> DataFrame:
    """One row per sheet data row: plant, file, upload time, day and the
    coerced number of every mapped target of that sheet."""
    mapped = S.mapped_data_cells(cells, column_map).select(
        "file_id", "sheet", "row_ord", "plant_id", "uploaded_at", "position", "value",
        F.explode_outer("targets").alias("target"))
    # Parse and coerce once per cell, before the aggregate, so every aggregate
    # input is fixed-width and the aggregate stays hash-based.
    cells_typed = mapped.select(
        "file_id", "sheet", "row_ord", "plant_id", "uploaded_at", "target",
        F.when(F.col("position") == 0, parse_day(F.col("value"))).alias("cell_day"),
        F.when(F.col("target").isNotNull(), coerce_number(F.col("value"))).alias("number"))
    aggs = [F.first("plant_id").alias("plant_id"),
            F.first("uploaded_at").alias("uploaded_at"),
            F.max("cell_day").alias("day")]
    # One SQL expression per target: a few dozen targets as Column trees
    # would cost thousands of calls into the JVM just to build the plan.
    aggs += [F.expr(f"max(CASE WHEN target = {_lit(t)} THEN number END) AS {_name(t)}")
             for _, t in targets]
    rows = cells_typed.groupBy("file_id", "sheet", "row_ord").agg(*aggs)
    return rows.filter(F.col("day").isNotNull())


def plant_day_values(cells: DataFrame, column_map: DataFrame) -> tuple[DataFrame, list[str]]:
    """Mapped numbers per (plant_id, day) present in all three sheets.

    Per sheet, the chosen row is the latest upload's first row of the day; the
    choice for all three sheets is one ``max_by`` aggregate on (plant_id, day).
    """
    targets = mapped_targets(column_map)
    rows = sheet_row_values(cells, column_map, targets)
    aggs = []
    for s in S.SHEETS:
        mine = ", ".join(["file_id", *[_name(t) for sh, t in targets if sh == s]])
        aggs.append(F.expr(
            f"max_by(CASE WHEN sheet = {_lit(s)} THEN struct({mine}) END, "
            f"CASE WHEN sheet = {_lit(s)} THEN struct(uploaded_at, file_id, -row_ord) END) "
            f"AS {_name(s)}"))
    per_day = (rows.groupBy("plant_id", "day").agg(*aggs)
               .filter(" AND ".join(f"{_name(s)} IS NOT NULL" for s in S.SHEETS)))
    cols = [f"{_name(sh)}.{_name(t)} AS {_name(t)}" for sh, t in targets]
    return per_day.selectExpr("plant_id", "day", *cols), [t for _, t in targets]


def _name(identifier: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + identifier.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A string literal for a SQL expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("double")


def derive_measures(df: DataFrame) -> DataFrame:
    """Adds influent loads, BOD5/COD ratios and per-zone oxygen means."""
    def c(name):
        return _col(df, name)

    return df.select(
        "*",
        mass_load(c("inf_so4_conc"), c("inf_flow")).alias("inf_so4"),
        mass_load(c("inf_po4p_conc"), c("inf_flow")).alias("inf_po4p"),
        safe_ratio(c("inf_bod5_conc"), c("inf_cod_conc")).alias("inf_ratio_bod5_cod"),
        safe_ratio(c("bio_in_bod5_conc"), c("bio_in_cod_conc")).alias("bio_in_ratio_bod5_cod"),
        strict_mean(c("bio_ctl_do_r1_z1"), c("bio_ctl_do_r2_z1"), c("bio_ctl_do_r3_z1"))
        .alias("bio_ctl_do_mean_z1"),
        strict_mean(c("bio_ctl_do_r1_z2"), c("bio_ctl_do_r2_z2"), c("bio_ctl_do_r3_z2"))
        .alias("bio_ctl_do_mean_z2"),
    )


def weather_table(archive: DataFrame, live: DataFrame, as_of: datetime.date) -> DataFrame:
    """Weather per (station_id, day): archive history plus appended live days."""
    history, _ = W.weather_history_build(archive)
    return W.weather_live_append(history, live, as_of)


def enrich_weather(df: DataFrame, plants: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of the serving station's weather; days without weather stay."""
    stations = plants.select("plant_id", "station_id")
    w = weather.select("station_id", "day", *W.MEASURES)
    return (df.join(stations, "plant_id", "left")
            .join(w, ["station_id", "day"], "left"))


def plant_days(spark: SparkSession, root: str,
               as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """D0: the analysis table before its period step, one row per (plant_id, day)."""
    return plant_days_from(read_table(spark, root, "sheet_cells"),
                           read_table(spark, root, "column_map"),
                           read_table(spark, root, "plants"),
                           weather_table(read_table(spark, root, "weather_archive"),
                                         read_table(spark, root, "weather_live"), as_of))


def plant_days_from(cells: DataFrame, column_map: DataFrame, plants: DataFrame,
                    weather: DataFrame) -> DataFrame:
    """D0 from given workbook cells and weather (see :func:`plant_days`)."""
    values, targets = plant_day_values(cells, column_map)
    derived = derive_measures(values)
    out = enrich_weather(derived, plants, weather)
    return out.select("plant_id", "day", *targets, *DERIVED, "station_id", *W.MEASURES)


def measure_columns(df: DataFrame) -> list[str]:
    """Measure columns of the analysis table, in table order."""
    return [c for c in df.columns if c not in ("plant_id", "day", "period", "station_id")]


def daily_plant_table(spark: SparkSession, root: str,
                      as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """The analysis table: D0 rows tagged with every named period containing them."""
    d0 = plant_days(spark, root, as_of)
    tagged = P.tag_periods(d0, read_table(spark, root, "period_defs"), as_of)
    return tagged.select("plant_id", "day", "period", *measure_columns(d0))


def period_rows(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Analysis rows of one named period."""
    d0 = plant_days(spark, root, as_of)
    return P.filter_period(d0, read_table(spark, root, "period_defs"), period, as_of)
