"""Reading the landed tables and where stored tables live.

Input tables are Parquet files named after the table (``raw_patient.parquet``,
``bundle_pages.parquet``, ``run_log.parquet``) in one folder. Stored layers go
under the shared folder the cluster names in ``spark.checkpoint.dir``; a local
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = {
    "Patient": "raw_patient",
    "Encounter": "raw_encounter",
    "Observation": "raw_observation",
    "Condition": "raw_condition",
}

# The raw envelope: one row per resource per fetch.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_json", T.StringType()),
        T.StructField("bundle_id", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("extraction_timestamp", T.StringType()),
        T.StructField("api_url_or_params", T.StringType()),
        T.StructField("load_date", T.StringType()),
        T.StructField("resource_type", T.StringType()),
    ]
)

# The audit log of pipeline runs.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("resource", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("records_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def ensure_utc(spark: SparkSession) -> None:
    """Clinical times are compared and stored in UTC; naive texts are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed Parquet table by name."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str, resource: str) -> DataFrame:
    """The raw envelope table of one resource type, in the declared column order."""
    from carelake.operators.resources import spec_for

    df = read_table(spark, source_dir, RAW_TABLES[spec_for(resource).name])
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_all_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four raw tables as one DataFrame (the envelope names the type of each row)."""
    frames = [read_raw(spark, source_dir, r) for r in RAW_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_raw_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Raw envelopes stored as JSON Lines (one record per line) with the declared schema.

    Partition folders ``resource_type=../load_date=..`` become columns again.
    """
    df = spark.read.schema(RAW_SCHEMA).json(path)
    return df.select(*[f.name for f in RAW_SCHEMA.fields])


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints (``spark.checkpoint.dir``).

    A session without the setting gets a fresh local folder, but only when it runs
    locally: on a cluster a machine-local folder would not be shared, so that fails.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables and checkpoints")
    local = tempfile.mkdtemp(prefix="carelake-")
    sc.setCheckpointDir(local)
    return local


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's stored tables."""
    return f"{storage_root(spark)}/carelake/{label}-{uuid.uuid4().hex[:12]}"


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new folder under the shared one that goes when the Spark application ends."""
    path = fresh_location(spark, label)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(folder)  # only folders that exist can be marked for removal
    system.deleteOnExit(folder)
    return path


def stored(df: DataFrame, label: str = "working") -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that lost executors force no long recomputation.

    The folder goes when the Spark application ends.
    """
    path = scratch_location(df.sparkSession, label)
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
