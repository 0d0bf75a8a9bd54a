"""Model results that arrive as JSON documents, flattened into tables.

A document is a list of five record lists: rules, confusion matrix, weights,
scores and ranges.  Classes, targets and predictors are part of the field names,
so no schema fits all documents; each is parsed once into a VARIANT, and its
fields are read as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.sources.tables import fresh_path

# Tables of a document, in its order.
RESULT_TABLES = ("rules", "confusion", "weights", "scores", "ranges")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """One row per field of every record of ``documents (plant_id, target, document)``.

    Returns ``plant_id, target, part, record, field, text, number``: part and
    record count from 0, strings are in ``text`` and numbers in ``number``, and a null
    field has neither.  Field names are kept as they are.  An empty list has no rows, and
    a document that is not JSON fails the job.
    """
    parsed = documents.select("plant_id", "target", F.parse_json("document").alias("parts"))
    view = "{parsed}"
    return documents.sparkSession.sql(f"""
        SELECT plant_id, target, part.pos AS part, record.pos AS record, field.key AS field,
               IF(schema_of_variant(field.value) = 'STRING', variant_get(field.value, '$', 'string'), NULL) AS text,
               IF(schema_of_variant(field.value) = 'STRING', NULL, variant_get(field.value, '$', 'double')) AS number
        FROM {view}, LATERAL variant_explode(parts) AS part, LATERAL variant_explode(part.value) AS record,
             LATERAL variant_explode(record.value) AS field""", parsed=parsed)


def result_tables(fields: DataFrame) -> dict[str, DataFrame]:
    """The typed table of each part, from the rows of :func:`flatten_documents`.

    What depends on the model is a map: class counts of ``rules`` and ``confusion``
    by class, and predictor values of ``scores`` by name.
    """
    name, number = F.col("field"), F.col("number")

    def text(of):
        return F.max(F.when(name == of, F.col("text")))

    def numbers(chosen, key=name):
        pairs = F.collect_list(F.when(chosen, F.struct(key.alias("name"), number.alias("value"))))
        return F.map_from_entries(F.array_sort(pairs))

    def counts(prefix):
        return F.transform_values(numbers(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 20)),
                                  lambda _, n: n.cast("long"))

    predicted = F.concat(F.lit("prediction("), F.col("target"), F.lit(")"))
    columns = {
        "rules": [text("Condition").alias("condition"), text("Prediction").alias("prediction"), counts("count_").alias("counts")],
        "confusion": [text("predicted").alias("predicted"), counts("true ").alias("counts")],
        "weights": [text("Attribute").alias("predictor"), F.max(F.when(name == "Weight", number)).alias("weight")],
        "scores": [F.to_date(text("Fecha")).alias("day"), text(F.col("target")).alias("actual"), text(predicted).alias("predicted"),
                   numbers(~name.isin("Fecha") & (name != F.col("target")) & (name != predicted)).alias("predictors")],
        "ranges": [text("Name").alias("variable"), text("Values").alias("values")],
    }
    return {table: fields.where(F.col("part") == part).groupBy("plant_id", "target", "record").agg(*columns[table])
            for part, table in enumerate(RESULT_TABLES)}


def store_results(documents: DataFrame, path: str | None = None) -> tuple[str, DataFrame]:
    """Write every part of ``documents`` as its own table under ``path`` (a fresh
    folder when not given).  Returns the folder and the flattened fields, which are
    stored there too, so the documents are parsed once."""
    spark: SparkSession = documents.sparkSession
    path = path or fresh_path(spark, "model_results")
    flatten_documents(documents).write.mode("overwrite").parquet(f"{path}/fields")
    fields = spark.read.parquet(f"{path}/fields")
    for name, table in result_tables(fields).items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    return path, fields


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """All tables of :func:`store_results` as one: ``plant_id, target, result, record``
    and the record's columns as JSON in ``content``."""
    tables = [spark.read.parquet(f"{path}/{name}") for name in RESULT_TABLES]
    found = None
    for name, table in zip(RESULT_TABLES, tables):
        content = F.to_json(F.struct(*[c for c in table.columns if c not in ("plant_id", "target", "record")]))
        rows = table.select("plant_id", "target", F.lit(name).alias("result"), "record", content.alias("content"))
        found = rows if found is None else found.unionByName(rows)
    return found
