"""Jobs over the analysis table: periods, derived measures, weather, limits,
freshness and span checks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.functions.parsing import epoch_millis, report_day
from plantflow.operators import audit as A
from plantflow.operators import periods as P
from plantflow.operators import profile as PR
from plantflow.plans import daily_table as D
from plantflow.sources.tables import read_table


def filter_period(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Analysis rows of a named period (start excluded, end included or open)."""
    return D.period_rows(spark, root, period, as_of).select(
        "plant_id", "day", "eff_bod5_conc", "inf_flow")


def slice_range(spark: SparkSession, root: str, start: str = "01/01/2019",
                end: str = "31/12/2019", as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Analysis rows of a custom period given as dd/mm/yyyy, both ends included."""
    d0 = D.plant_days(spark, root, as_of)
    return P.slice_range(d0, start, end).select("plant_id", "day", "eff_bod5_conc", "inf_flow")


def tag_periods(spark: SparkSession, root: str,
                as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Every plant day with each named period containing it."""
    return D.daily_plant_table(spark, root, as_of).select("plant_id", "day", "period")


def daily_plant_table(spark: SparkSession, root: str,
                      as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """The analysis table, one row per plant, day and period."""
    return D.daily_plant_table(spark, root, as_of)


def mass_loads(spark: SparkSession, root: str,
               as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Daily influent sulphate and phosphate loads (kg/day)."""
    return D.plant_days(spark, root, as_of).select("plant_id", "day", "inf_so4", "inf_po4p")


def bod_cod_ratios(spark: SparkSession, root: str,
                   as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Daily BOD5/COD ratio at the plant inlet and at the bioreactor inlet."""
    return D.plant_days(spark, root, as_of).select(
        "plant_id", "day", "inf_ratio_bod5_cod", "bio_in_ratio_bod5_cod")


def oxygen_zone_means(spark: SparkSession, root: str,
                      as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Daily mean dissolved oxygen per aeration zone, NULL on any gap."""
    return D.plant_days(spark, root, as_of).select(
        "plant_id", "day", "bio_ctl_do_mean_z1", "bio_ctl_do_mean_z2")


def enrich_weather(spark: SparkSession, root: str,
                   as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Every plant day with its serving station's weather (NULL when none)."""
    return D.plant_days(spark, root, as_of).select(
        "plant_id", "day", "station_id", "precip_mm", "temp_tenths",
        "pres00", "pres07", "pres13", "pres18")


def latest_day(spark: SparkSession, root: str,
               as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Most recent stored day per plant, or yesterday when it has none."""
    d0 = D.plant_days(spark, root, as_of)
    last = d0.groupBy("plant_id").agg(F.max("day").alias("last"))
    plants = read_table(spark, root, "plants").select("plant_id")
    return (plants.join(last, "plant_id", "left")
            .select("plant_id",
                    F.coalesce("last", F.date_sub(F.lit(as_of), 1)).alias("latest_day"),
                    F.col("last").isNotNull().alias("known")))


def month_extent(spark: SparkSession, root: str,
                 as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Distinct months with data per plant and the month range padded by one."""
    d0 = D.plant_days(spark, root, as_of)
    return PR.month_extent(d0)


def attach_limits(spark: SparkSession, root: str,
                  variable_set: str = defaults.VARIABLE_SET,
                  as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """The variable set's indicators per plant day in long form, with limits."""
    d0 = D.plant_days(spark, root, as_of)
    limits = read_table(spark, root, "discharge_limits")
    return PR.attach_limits(d0, limits, variable_set)


def audit_min_span(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                   as_of: datetime.date = defaults.AS_OF,
                   threshold: float = defaults.MIN_SPAN_MONTHS) -> DataFrame:
    """Whether each plant's rows of a period span enough months to model."""
    rows = D.period_rows(spark, root, period, as_of)
    return A.audit_min_span(rows, threshold)


def report_dates(spark: SparkSession, root: str,
                 as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Month-first short dates, as model results write them, parsed back.

    The texts are made from every distinct day of the analysis table, with
    and without the midnight clock time.
    """
    days = D.plant_days(spark, root, as_of).select("day").distinct()
    short = F.format_string("%d/%d/%s", F.month("day"), F.dayofmonth("day"),
                            F.date_format("day", "yy"))
    texts = days.select(F.explode(F.array(short, F.concat(short, F.lit(" 12:00 AM")))).alias("text"))
    day = report_day(F.col("text"))
    return texts.select("text", day.alias("day"),
                        F.date_format(day, "dd/MM/yyyy").alias("day_text"),
                        epoch_millis(day).alias("epoch_ms"))


def period_limits(spark: SparkSession, root: str, variable_set: str) -> DataFrame:
    """The discharge limits of one variable set, broadcast when small."""
    limits = read_table(spark, root, "discharge_limits")
    return limits.filter(F.col("variable_set") == variable_set)
