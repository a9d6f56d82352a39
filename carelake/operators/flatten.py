"""Flattening whole payloads into columns, with the schema inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.tables import stored


def infer_payload_schema(spark: SparkSession, payloads: DataFrame, staging: str) -> T.StructType:
    """The JSON schema of all payloads, inferred in parallel by Spark's JSON reader.

    The payload texts are staged as text files first, so inference reads them on
    the executors instead of passing rows through Python. Each takes one line: line breaks
    in JSON only ever stand between its parts, so spaces can replace them.
    """
    payloads.select(F.regexp_replace("raw_json", "[\\r\\n]", " ").alias("raw_json")).write.mode("overwrite").text(staging)
    return spark.read.option("mode", "DROPMALFORMED").json(staging).schema


def flatten_columns(schema: T.StructType, prefix: str, path: list[str] | None = None) -> list:
    """Column expressions for every leaf of nested structs (arrays are kept whole)."""
    path = path or []
    columns = []
    for f in schema.fields:
        here = path + [f.name]
        if isinstance(f.dataType, T.StructType):
            columns.extend(flatten_columns(f.dataType, prefix, here))
        else:
            expr = F.col("_doc")
            for part in here:
                expr = expr[part]
            columns.append(expr.alias("__".join([prefix, *here])))
    return columns


def flatten_payloads(spark: SparkSession, bronze: DataFrame, resource: str, staging: str) -> DataFrame:
    """One row per stored resource: its id and type, then each nested member as a column."""
    bronze = stored(bronze.select("fhir_id", "resource_type", "raw_json"))  # read twice: for the schema and for the rows
    schema = infer_payload_schema(spark, bronze, staging)
    parsed = bronze.select("fhir_id", "resource_type", F.from_json("raw_json", schema).alias("_doc"))
    return parsed.select("fhir_id", "resource_type", *flatten_columns(schema, resource.lower()))
