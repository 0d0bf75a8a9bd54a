"""Incremental nightly refresh of the stored analysis table.

The stored table is partitioned by month, so the number of its files follows the
calendar and not the number of plants.  A refresh finds the
(plant, month) pairs touched by uploads newer than the last run, those whose
stored weather no longer matches the weather table (live days appended since)
and those with days that the moved run date lets into an open period.  It
recomputes only these plant-months, from the files that hold them, and writes
their months anew with the stored rows of the other plants.  Rerunning with the
same ``since`` changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.functions.parsing import parse_day
from plantflow.operators import audit as A
from plantflow.operators import periods as P
from plantflow.operators import sheets as S
from plantflow.operators import weather as W
from plantflow.plans import daily_table as D
from plantflow.sources.tables import fresh_path, materialize, read_table

PLANT_MONTH = ("plant_id", "month")
# How the stored tables are laid out; one laid out otherwise is built anew.
LAYOUT = "month"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    # Spark may take the months in the folders' names for dates.
    return table.withColumn("month", F.date_format("month", "yyyy-MM")) if "month" in table.columns else table


def _write(df: DataFrame, path: str, partitions: tuple[str, ...] = ("month",), whole: bool = False) -> None:
    """Replace the partitions in ``df``, or with ``whole`` the whole table.  Rows of
    a partition come together in few files; a large one is written by several tasks."""
    (df.hint("rebalance", *[F.col(c) for c in partitions])
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*partitions).parquet(path))


def _replace(fresh: DataFrame, path: str, touched: DataFrame) -> None:
    """Put ``fresh`` in the place of the stored rows of the ``touched`` plant-months."""
    stored = _stored(fresh.sparkSession, path)
    if stored is not None:
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        kept = (stored.filter(F.col("month").isin(months))
                .join(touched, [*PLANT_MONTH], "left_anti"))
        fresh = fresh.unionByName(kept)
    # Spark moves the new partitions in place when all are written, so they may read the old ones.
    _write(fresh, path)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("day", "yyyy-MM"))


def _days_of_files(cells: DataFrame) -> DataFrame:
    """(file_id, plant_id, uploaded_at, day, month) of every dated row, from the date cells alone."""
    return (S.positioned(cells).filter(F.col("is_data") & (F.col("position") == 0))
            .select("file_id", "plant_id", "uploaded_at", parse_day(F.col("value")).alias("day"))
            .filter(F.col("day").isNotNull())
            .withColumn("month", F.date_format("day", "yyyy-MM")))


def _write_audits(cells: DataFrame, column_map: DataFrame, since: datetime.datetime | None, path: str) -> None:
    """Findings on uploads, one partition per audit and month of upload.  All
    months from that of ``since`` on are written anew, so none is added twice."""
    if since is not None:
        cells = cells.filter(F.col("uploaded_at") >= F.lit(since.replace(
            day=1, hour=0, minute=0, second=0, microsecond=0)))
    files = cells.groupBy("file_id").agg(F.date_format(F.first("uploaded_at"), "yyyy-MM").alias("uploaded"))
    missing = A.audit_missing_columns(S.column_catalog(cells), column_map).select(
        "file_id", "plant_id", "section", "target", F.lit("missing_column").alias("audit"), F.col("source").alias("detail"))
    empty = A.audit_all_null(cells, column_map).select(
        "file_id", "plant_id", "section", "target", F.lit("all_null").alias("audit"), F.col("reason").alias("detail"))
    _write(missing.unionByName(empty).join(files, "file_id"), path, ("audit", "uploaded"))


def _repeats(cells: DataFrame) -> DataFrame:
    """Sheet days that occur on several rows."""
    return _with_month(A.audit_duplicate_keys(S.data_rows(cells)))


def build_table(cells: DataFrame, spark: SparkSession, root: str,
                as_of: datetime.date) -> DataFrame:
    """The analysis table (with periods) from the given upload cells."""
    weather = D.weather_table(read_table(spark, root, "weather_archive"),
                              read_table(spark, root, "weather_live"), as_of)
    d0 = D.plant_days_from(cells, read_table(spark, root, "column_map"),
                           read_table(spark, root, "plants"), weather)
    tagged = P.tag_periods(d0, read_table(spark, root, "period_defs"), as_of)
    return tagged.select("plant_id", "day", "period", *D.measure_columns(d0))


def store_whole(cells: DataFrame, spark: SparkSession, root: str, store: str, as_of: datetime.date) -> None:
    """Store the table and audits of all ``cells``, and the run date they hold for."""
    _write(_with_month(build_table(cells, spark, root, as_of)), store, whole=True)
    _write_audits(cells, read_table(spark, root, "column_map"), None, f"{store}_audits")
    _write(_repeats(cells), f"{store}_repeated_days", whole=True)
    _write_run_date(spark, store, as_of)


def _write_run_date(spark: SparkSession, store: str, as_of: datetime.date) -> None:
    spark.range(1).select(F.lit(as_of).alias("as_of"), F.lit(LAYOUT).alias("layout")).write.mode("overwrite").parquet(f"{store}_run")


def refresh(spark: SparkSession, root: str, store: str, since: datetime.datetime,
            as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Bring the table stored at ``store`` to the run date ``as_of``.

    Findings on uploads go to ``<store>_audits``, repeated sheet days to
    ``<store>_repeated_days``.  A missing table, one without a stored run date or
    laid out otherwise and an earlier ``as_of`` than the last lead to a full build.
    """
    cells = read_table(spark, root, "sheet_cells")
    stored, last_run = _stored(spark, store), _stored(spark, f"{store}_run")
    run = last_run.first().asDict() if last_run is not None else {}
    last = run.get("as_of") if run.get("layout") == LAYOUT else None
    if stored is None or last is None or as_of < last:
        store_whole(cells, spark, root, store, as_of)
        return spark.read.parquet(store)
    days = _days_of_files(cells)
    entered = F.col("day").between(F.lit(last - datetime.timedelta(days=1)), F.lit(as_of)) & F.lit(as_of > last)
    new_rows = days.filter((F.col("uploaded_at") > F.lit(since)) | entered).select("plant_id", "month")
    weather = D.weather_table(read_table(spark, root, "weather_archive"),
                              read_table(spark, root, "weather_live"), as_of)
    stations = read_table(spark, root, "plants").select("plant_id", "station_id")
    current = (stored.select("plant_id", "day", "month", *W.MEASURES).distinct()
               .join(stations, "plant_id", "left")
               .join(weather.select("station_id", "day",
                                    *[F.col(m).alias(f"w_{m}") for m in W.MEASURES]),
                     ["station_id", "day"], "left"))
    changed = F.lit(False)
    for m in W.MEASURES:
        changed = changed | ~F.col(m).eqNullSafe(F.col(f"w_{m}"))
    weather_months = current.filter(changed).select("plant_id", "month")
    touched = materialize(new_rows.unionByName(weather_months).distinct())
    files = days.join(touched, ["plant_id", "month"], "left_semi").select("file_id").distinct()
    held = cells.join(files, "file_id", "left_semi")
    fresh = _with_month(build_table(held, spark, root, as_of)).join(touched, [*PLANT_MONTH], "left_semi")
    _replace(fresh, store, touched)
    _write_audits(cells, read_table(spark, root, "column_map"), since, f"{store}_audits")
    _replace(_repeats(held).join(touched, [*PLANT_MONTH], "left_semi"), f"{store}_repeated_days", touched)
    _write_run_date(spark, store, as_of)
    return spark.read.parquet(store)


def daily_plant_table_refresh(spark: SparkSession, root: str,
                              since: datetime.datetime = datetime.datetime(2024, 6, 30),
                              as_of: datetime.date = defaults.AS_OF,
                              store: str | None = None) -> DataFrame:
    """The stored analysis table after a refresh.

    Without ``store``, first builds the table as the last run saw it (uploads
    up to ``since``) in a fresh folder, then refreshes it.
    """
    if store is None:
        store = fresh_path(spark, "daily_table")
        older = read_table(spark, root, "sheet_cells").filter(F.col("uploaded_at") <= F.lit(since))
        store_whole(older, spark, root, store, as_of)
    out = refresh(spark, root, store, since, as_of)
    return out.select("plant_id", "day", "period",
                      *[c for c in out.columns if c not in ("plant_id", "day", "period", "month")])
