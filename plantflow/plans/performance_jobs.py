"""Monthly compliance and performance of the fleet, instrument silences and limits files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow import defaults
from plantflow.functions.parsing import strip_blanks
from plantflow.plans import daily_table as D
from plantflow.plans.instrument_jobs import clean_readings
from plantflow.sources.tables import fresh_path, read_table

# Limits of this set are least values (removal rates); all others are greatest values.
LEAST_VALUE_SET = "efficiency"
SILENCE_DAYS = 7
LIMITS_HEADER = ("Atributo", "Valor_MAX_NORMA")


def compliance(days: DataFrame, limits: DataFrame) -> DataFrame:
    """Per plant, month and limit: days with a value, days that break the limit
    and the worst value.  A value equal to its limit complies.

    The limits are configuration of a few rows; they become literals, so the
    days are aggregated once without a join.
    """
    rows = limits.select("variable_set", "variable", "limit_value").distinct().collect()
    measures = F.array(*[
        F.struct(F.lit(r["variable_set"]).alias("variable_set"), F.lit(r["variable"]).alias("variable"),
                 F.lit(r["limit_value"]).cast("double").alias("limit_value"),
                 (F.col(r["variable"]) if r["variable"] in days.columns else F.lit(None))
                 .cast("double").alias("value"))
        for r in rows])
    least = F.col("variable_set") == LEAST_VALUE_SET
    breach = F.when(least, F.col("value") < F.col("limit_value")).otherwise(
        F.col("value") > F.col("limit_value"))
    return (days.select("plant_id", F.trunc("day", "month").alias("month"), F.inline(measures))
            .groupBy("plant_id", "month", "variable_set", "variable", "limit_value")
            .agg(F.count("value").alias("n_values"), F.count_if(breach).alias("n_breaches"),
                 F.min("value").alias("lowest"), F.max("value").alias("highest"))
            .withColumn("worst_value", F.when(least, F.col("lowest")).otherwise(F.col("highest")))
            .drop("lowest", "highest"))


def basin_months(days: DataFrame, plants: DataFrame) -> DataFrame:
    """Per basin and month: water treated, COD removed and energy used, over the
    days on which flow, both COD values and energy were measured.  Plants
    without a basin, or unknown ones, share the row of a null basin."""
    basin = F.nullif(F.lower(strip_blanks(F.col("basin"))), F.lit(""))
    removed = (F.col("inf_cod_conc") - F.col("eff_cod_conc")) * F.col("inf_flow") / 1000
    return (days.select("plant_id", "day", "inf_flow", "inf_cod_conc", "eff_cod_conc", "power_kwh").na.drop()
            .join(plants.select("plant_id", basin.alias("basin")), "plant_id", "left")
            .groupBy("basin", F.trunc("day", "month").alias("month"))
            .agg(F.count_distinct("plant_id").alias("n_plants"), F.count("*").alias("n_plant_days"),
                 F.sum("inf_flow").alias("treated_m3"), F.sum(removed).alias("cod_removed_kg"),
                 F.sum("power_kwh").alias("energy_kwh"))
            .withColumn("kwh_per_m3", F.try_divide("energy_kwh", "treated_m3"))
            .withColumn("kwh_per_kg_cod", F.try_divide("energy_kwh", "cod_removed_kg")))


def silences(clean: DataFrame, as_of: datetime.datetime, days: int = SILENCE_DAYS) -> DataFrame:
    """Times of more than ``days`` whole days without a clean reading of a
    plant's tag before ``as_of``; one that lasts until then has no end.

    No such silence fits into a day, so only each day's first and last reading
    are put in order: a busy tag costs one row a day.
    """
    end = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")
    daily = (clean.where(F.col("read_at") < end).groupBy("plant_id", "tag", "day")
             .agg(F.min("read_at").alias("first"), F.max("read_at").alias("silent_from")))
    following = F.lead("first").over(Window.partitionBy("plant_id", "tag").orderBy("day"))
    gap = F.coalesce("silent_to", end) - F.col("silent_from")
    seconds = F.expr("extract(DAY FROM gap) * 86400D + extract(HOUR FROM gap) * 3600D "
                     "+ extract(MINUTE FROM gap) * 60D + extract(SECOND FROM gap)")
    return (daily.withColumn("silent_to", following).withColumn("gap", gap)
            .where(F.col("gap") > F.expr(f"INTERVAL '{int(days)}' DAY"))
            .select("plant_id", "tag", "silent_from", "silent_to", (seconds / 3600).alias("hours")))


def write_limits(limits: DataFrame, path: str) -> None:
    """One ``;``-separated file per variable set under ``path``; replaces earlier ones."""
    (limits.select("variable_set", F.col("variable").alias(LIMITS_HEADER[0]),
                   F.col("limit_value").alias(LIMITS_HEADER[1])).distinct()
     .repartition("variable_set").write.mode("overwrite").partitionBy("variable_set")
     .csv(path, sep=";", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def read_limits(spark: SparkSession, path: str) -> DataFrame:
    """The limits files under ``path`` as (variable_set, variable, limit_value)."""
    schema = f"{LIMITS_HEADER[0]} string, {LIMITS_HEADER[1]} double, variable_set string"
    return spark.read.csv(path, schema=schema, sep=";", header=True, escape='"').select(
        "variable_set", F.col(LIMITS_HEADER[0]).alias("variable"), F.col(LIMITS_HEADER[1]).alias("limit_value"))


def discharge_compliance(spark: SparkSession, root: str, as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Monthly compliance of every plant with every discharge limit."""
    return compliance(D.plant_days(spark, root, as_of), read_table(spark, root, "discharge_limits"))


def basin_performance(spark: SparkSession, root: str, as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Monthly water, COD and energy balance of every river basin."""
    return basin_months(D.plant_days(spark, root, as_of), read_table(spark, root, "plants"))


def instrument_outages(spark: SparkSession, root: str, as_of: datetime.date = defaults.AS_OF) -> DataFrame:
    """Silences of more than a week of every instrument before ``as_of``."""
    return silences(clean_readings(spark, root), datetime.datetime.combine(as_of, datetime.time()))


def limits_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The discharge limits written as one file per variable set and read back."""
    path = path or fresh_path(spark, "limits")
    write_limits(read_table(spark, root, "discharge_limits"), path)
    return read_limits(spark, path)
