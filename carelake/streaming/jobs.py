"""Structured Streaming jobs: the same layers and counts, kept up to date as data arrives.

Each job reads a landed table as a file stream, processes what is available
(``availableNow``) and stops; the checkpoint folder keeps the stream's progress,
so a restart resumes after the last committed micro-batch. Give a job the same storage
folder ``root`` on each call to go on where it stopped; without one it starts afresh.
Micro-batch handlers are idempotent: bronze and silver steps skip load days already recorded as
finished, and aggregate results are rewritten whole from the streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import diagnostics as D
from carelake.operators import landing as L
from carelake.operators import marts as M
from carelake.operators.resources import parse_resources
from carelake.plans.pipeline import Pipeline
from carelake.sources.tables import LOG_SCHEMA, RAW_SCHEMA, RAW_TABLES, ensure_utc, fresh_location
from carelake.sources.warehouse import Warehouse

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("bundle_json", T.StringType()),
    ]
)


def table_stream(spark: SparkSession, source_dir: str, file_name: str, schema: T.StructType) -> DataFrame:
    """A landed Parquet table read as a stream, whether it is one file or a folder of part files.

    File streams take folders or patterns; as a pattern, the name matches either.
    """
    return spark.readStream.schema(schema).parquet(f"{source_dir}/{file_name[:-1]}[{file_name[-1]}]")


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Processes everything available through ``handler(batch, batch_id)``, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_layers(spark: SparkSession, source_dir: str, resource: str, root: str, layers=("bronze", "silver")) -> Pipeline:
    """Keeps a type's bronze (and silver) tables up to date from its raw envelopes read as a stream.

    Each micro-batch holds whole load days in ascending order; it is upserted with
    the daily rules, and its dropped rows are quarantined. Rows of
    finished load days are merged into the stored history.
    """
    ensure_utc(spark)
    p = Pipeline(spark, source_dir, root)
    quarantine = p.wh.path("quarantine", f"{resource.lower()}_dropped")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        staged = batch.checkpoint(eager=True)
        dropped = D.malformed_resources(staged)
        if not dropped.isEmpty():
            # A folder for each batch: a repeated batch replaces its own rows and no others.
            dropped.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        rows = parse_resources(staged, resource)
        p.merge_late(resource, rows, layers)
        p.advance(resource, layers=layers, rows=rows)

    stream = table_stream(spark, source_dir, f"{RAW_TABLES[resource]}.parquet", RAW_SCHEMA)
    run_until_caught_up(stream, on_batch, f"{root}/_streams/{resource.lower()}")
    return p


def stream_bronze_observation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The bronze observation table maintained from the raw stream."""
    return maintain_layers(spark, source_dir, "Observation", root or fresh_location(spark, "stream-bronze"), ("bronze",)).bronze("Observation")


def stream_silver_condition(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The condition history maintained from the raw stream (bronze upsert, then one version step per day)."""
    return maintain_layers(spark, source_dir, "Condition", root or fresh_location(spark, "stream-silver")).silver("Condition")


def stream_condition_prevalence(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Condition prevalence kept current as condition envelopes stream in.

    After each micro-batch, the groups touched by conditions that changed (their
    old and new groups) are recomputed from the current conditions and replaced,
    so a condition that moves between groups is never counted twice. A micro-batch that was
    stopped midway may have changed the history already: when it comes again, all groups are recomputed.
    """
    ensure_utc(spark)
    root = root or fresh_location(spark, "stream-prevalence")
    p = Pipeline(spark, source_dir, root)
    group = ["condition_code", "condition_name", "condition_code_system"]

    def current_groups(history: DataFrame) -> DataFrame:
        cur = M.current_rows(history)
        return cur.select(
            "fhir_id", "row_hash",
            F.col("code_value").alias("condition_code"),
            F.col("code_display").alias("condition_name"),
            F.col("code_system").alias("condition_code_system"),
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        staged = batch.checkpoint(eager=True)
        begun = p.wh.try_read("log", "prevalence_batches")
        again = begun is not None and not begun.where(F.col("batch_id") == batch_id).isEmpty()
        if not again:
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(p.wh.path("log", "prevalence_batches"))
        before = p.wh.try_read("silver", "condition")
        before_groups = None if before is None else current_groups(before).checkpoint(eager=True)
        rows = parse_resources(staged, "Condition")
        p.merge_late("Condition", rows)
        p.advance("Condition", rows=rows)
        after = p.silver("Condition")
        facts = M.condition_fact(M.current_rows(after))
        stored = p.wh.try_read("gold", "gold_condition_prevalence")
        if again or stored is None or before_groups is None:
            result = M.condition_prevalence(facts)
        else:
            after_groups = current_groups(after)
            changed = after_groups.join(before_groups, ["fhir_id", "row_hash"], "left_anti").select("fhir_id")
            touched = (
                after_groups.join(changed, "fhir_id", "left_semi").select(*group)
                .unionByName(before_groups.join(changed, "fhir_id", "left_semi").select(*group))
                .distinct()
            )
            same_group = [stored[c].eqNullSafe(touched[c]) for c in group]
            keep = stored.join(touched, same_group, "left_anti")
            regrouped = facts.join(touched, [facts[c].eqNullSafe(touched[c]) for c in group], "left_semi")
            result = keep.unionByName(M.condition_prevalence(regrouped))
        p.wh.overwrite(result, "gold", "gold_condition_prevalence", by=())

    stream = table_stream(spark, source_dir, "raw_condition.parquet", RAW_SCHEMA)
    run_until_caught_up(stream, on_batch, f"{root}/_streams/prevalence")
    return p.wh.read("gold", "gold_condition_prevalence")


def stream_raw_landing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lands pages as they arrive: envelope rows as JSON Lines per type and day, one audit row per batch and type.

    Each micro-batch has its own folder, which a replay after a restart replaces; one recorded as finished is skipped.
    """
    ensure_utc(spark)
    root = root or fresh_location(spark, "stream-landing")
    wh = Warehouse(spark, root)
    path = wh.path("raw", "envelopes")
    done_path = wh.path("log", "landed_batches")

    def on_batch(pages: DataFrame, batch_id: int) -> None:
        done = wh.try_read("log", "landed_batches")
        if done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty():
            return
        rows = L.explode_bundles(pages).checkpoint(eager=True)
        found = rows.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n"))
        types = pages.where("resource_type is not null").select("resource_type").distinct()  # pages without entries count as well
        counts = types.join(found, "resource_type", "left").fillna(0, ["n"]).collect()
        rows.write.mode("overwrite").partitionBy("resource_type", "load_date").json(f"{path}/batch={batch_id}")
        if any(r["n"] for r in counts):
            wh.log([(r["resource_type"], "raw", r["n"], "SUCCESS", f"batch={batch_id}") for r in counts])
        else:
            wh.log([("all", "raw", 0, "WARNING", f"batch={batch_id} had no entries")])
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(done_path)

    stream = table_stream(spark, source_dir, "bundle_pages.parquet", PAGES_SCHEMA)
    run_until_caught_up(stream, on_batch, f"{root}/_streams/landing")
    from carelake.sources.tables import read_raw_jsonl

    return L.typed_envelopes(read_raw_jsonl(spark, path))


def stream_ingest_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Entry and page counts per type and load day, maintained from the four raw tables read as one stream.

    Each micro-batch stores the counts of its own pages in a folder of its own, which a repeated batch replaces. So
    rows of any day may arrive late, no state is kept, and a batch writes no more than it brings.
    """
    ensure_utc(spark)
    root = root or fresh_location(spark, "stream-ingest")
    path = f"{root}/gold/page_counts"
    page = ["resource_type", "load_date", "bundle_id", "page_number"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*page).agg(F.count(F.lit(1)).alias("entries")).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    stream = table_stream(spark, source_dir, "raw_*.parquet", RAW_SCHEMA)
    on_batch(spark.createDataFrame([], RAW_SCHEMA), -1)  # a table to read even if no row ever arrives
    run_until_caught_up(stream, on_batch, f"{root}/_streams/page_counts")
    counts = spark.read.parquet(path).groupBy(*page).agg(F.sum("entries").alias("entries"))
    return counts.groupBy("resource_type", F.col("load_date").try_cast("date").alias("load_date")).agg(
        F.sum("entries").cast("bigint").alias("entry_count"), F.count(F.lit(1)).alias("page_count")
    )


def log_alert_windows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """ERROR and WARNING events per UTC day, layer and resource, from the audit log read as a stream.

    No watermark: late events of any day still count; the state holds one row per group.
    """
    ensure_utc(spark)
    root = root or fresh_location(spark, "stream-alerts")
    wh = Warehouse(spark, root)
    stream = table_stream(spark, source_dir, "run_log.parquet", LOG_SCHEMA)
    alerts = (
        stream.where(F.col("status").isin("ERROR", "WARNING"))
        .groupBy(F.to_date("log_ts").alias("day"), "layer", "resource")
        .agg(
            F.count_if(F.col("status") == "ERROR").cast("bigint").alias("error_events"),
            F.count_if(F.col("status") == "WARNING").cast("bigint").alias("warning_events"),
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite(batch, "gold", "log_alerts", by=())

    run_until_caught_up(alerts, on_batch, f"{root}/_streams/alerts", output_mode="complete")
    return wh.read("gold", "log_alerts")
