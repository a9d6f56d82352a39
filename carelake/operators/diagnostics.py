"""Diagnostics over raw envelopes and bronze tables: what arrived, what was dropped, what drifts.

Every function is a DataFrame -> DataFrame aggregation; raw inputs carry the
envelope columns (``resource_type`` names the type of each row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import clinical as C
from carelake.functions.json import is_json_object, top_level_members
from carelake.operators.history import latest_per_key
from carelake.operators.resources import SPECS, classify_envelopes, typed_provenance

_META = "id string, meta struct<versionId: string, lastUpdated: string>"


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Per (resource_type, load day): landed entries and distinct pages ('' is an ordinary bundle id)."""
    return raw.groupBy("resource_type", F.col("load_date").try_cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.count_distinct(F.struct("bundle_id", "page_number")).alias("page_count"),
    )


def member_census(raw: DataFrame) -> DataFrame:
    """How many JSON-object rows of each type carry each top-level member (once per row)."""
    members = raw.select("resource_type", F.explode(top_level_members("raw_json")).alias("member"))
    return members.groupBy("resource_type", "member").agg(F.count(F.lit(1)).alias("row_count"))


def malformed_resources(raw: DataFrame) -> DataFrame:
    """Raw rows that parsing drops, with the first reason: malformed_json, wrong_type or missing_id."""
    return classify_envelopes(raw).where(F.col("drop_reason").isNotNull()).select(
        "resource_type",
        F.col("load_date").try_cast("date").alias("load_date"),
        "extraction_timestamp",
        F.col("drop_reason").alias("reason"),
        "raw_json",
    )


def kept_envelopes(raw: DataFrame) -> DataFrame:
    """Raw rows that parsing keeps, with `fhir_id`, typed provenance and `row_hash`."""
    classified = classify_envelopes(raw).where(F.col("drop_reason").isNull())
    return typed_provenance(classified.withColumn("fhir_id", F.col("_id"))).drop("_id", "_declared_type", "drop_reason")


def with_last_updated(raw: DataFrame) -> DataFrame:
    """JSON-object rows with `fhir_id`, `version_id` and `last_updated` (UTC instant, NULL when unparseable)."""
    head = F.from_json("raw_json", _META)
    return raw.where(is_json_object("raw_json")).select(
        "*",
        head["id"].alias("fhir_id"),
        head["meta"]["versionId"].alias("version_id"),
        C.parse_instant(head["meta"]["lastUpdated"]).alias("last_updated"),
    )


def updated_window(raw: DataFrame, start, end) -> DataFrame:
    """Distinct resource versions whose last-updated UTC day lies in [start, end]; no cap on rows."""
    rows = with_last_updated(raw).where(F.col("fhir_id").isNotNull() & F.col("last_updated").isNotNull())
    day = F.to_date("last_updated")
    return (
        rows.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("resource_type", "fhir_id", "version_id", "last_updated")
        .distinct()
    )


def late_arrivals(raw: DataFrame, window_days: int = 3) -> DataFrame:
    """Per (type, load day): rows whose last-updated day precedes the day's fetch window, and the largest lag."""
    rows = with_last_updated(raw).where(F.col("last_updated").isNotNull())
    load_day = F.col("load_date").try_cast("date")
    updated_day = F.to_date("last_updated")
    lag = F.datediff(load_day, updated_day)
    late = updated_day < F.date_sub(load_day, window_days - 1)
    return rows.groupBy("resource_type", load_day.alias("load_date")).agg(
        F.count(F.lit(1)).alias("considered_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def same_day_duplicates(raw: DataFrame) -> DataFrame:
    """Resources returned more than once on one load day, with distinct payloads and pages."""
    head = F.from_json("raw_json", "id string")
    rows = raw.where(is_json_object("raw_json")).withColumn("fhir_id", head["id"]).where(F.col("fhir_id").isNotNull())
    return (
        rows.groupBy("resource_type", "fhir_id", F.col("load_date").try_cast("date").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("raw_json").alias("distinct_payloads"),
            F.count_distinct(F.struct("bundle_id", "page_number")).alias("distinct_pages"),
        )
        .where(F.col("row_count") >= 2)
    )


def refetch_stats(raw: DataFrame) -> DataFrame:
    """Per (type, load day): picks that are new, changed or unchanged against earlier days' picks."""
    kept = kept_envelopes(raw).select("resource_type", "fhir_id", "load_date", "extraction_timestamp", "row_hash", "api_url_or_params")
    picks = latest_per_key(kept, ["resource_type", "fhir_id", "load_date"])
    by_day = Window.partitionBy("resource_type", "fhir_id").orderBy("load_date")
    previous = F.lag("row_hash").over(by_day)
    flagged = picks.withColumn("_prev", previous)
    return flagged.groupBy("resource_type", "load_date").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("_prev").isNull()).cast("bigint").alias("new_ids"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("row_hash"))).cast("bigint").alias("changed"),
        F.count_if(F.col("_prev") == F.col("row_hash")).cast("bigint").alias("unchanged"),
    )


# --- bronze ---------------------------------------------------------------------------------


def _unpivot_fields(df: DataFrame, resource: str, metrics: dict[str, dict[str, F.Column]]) -> DataFrame:
    """One aggregate over a table, reshaped to one row per field."""
    aggs = [expr.alias(f"{field}__{name}") for field, by_name in metrics.items() for name, expr in by_name.items()]
    wide = df.agg(*aggs)
    names = next(iter(metrics.values())).keys()
    per_field = [
        F.struct(F.lit(field).alias("field"), *[F.col(f"{field}__{n}").cast("bigint").alias(n) for n in names])
        for field in metrics
    ]
    return wide.select(F.lit(resource).alias("resource_type"), F.explode(F.array(*per_field)).alias("_m")).select(
        "resource_type", "_m.*"
    )


def field_completeness(bronze: DataFrame, resource: str) -> DataFrame:
    """Per extracted field: bronze rows and rows carrying a value (an empty string counts)."""
    spec = SPECS[resource]
    metrics = {f: {"rows": F.count(F.lit(1)), "non_null": F.count(f)} for f in spec.extracted_fields}
    return _unpivot_fields(bronze, resource, metrics)


def unparseable_dates(bronze: DataFrame, resource: str) -> DataFrame:
    """Per date field: stored texts, those cleansing cannot read, and partial dates (yyyy or yyyy-MM)."""
    spec = SPECS[resource]
    metrics = {}
    for f, kind in spec.date_fields.items():
        parsed = C.parse_leading_date(f) if kind == "date" else C.parse_instant(f)
        metrics[f] = {
            "non_null": F.count(f),
            "unparsed": F.count_if(F.col(f).isNotNull() & parsed.isNull()),
            "partial": F.count_if(C.is_partial_date(f)),
        }
    return _unpivot_fields(bronze, resource, metrics)


def status_census(bronze: DataFrame, resource: str) -> DataFrame:
    """Each stored status (or gender) text beside its normalised value, with its row count."""
    field = SPECS[resource].status_field
    return bronze.groupBy(F.col(field).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(resource).alias("resource_type"),
        F.lit(field).alias("field"),
        "raw_value",
        C.normalize_code("raw_value").alias("normalized_value"),
        "row_count",
    )


def loads_to_repeat(log: DataFrame, expected: list[tuple[str, str]]) -> DataFrame:
    """The daily loads that failed or never ran, from the log's first day to its last.

    ``expected`` lists (layer, resource). A load is ``missing`` on a day without any event of it, and ``failed`` when nothing but
    errors followed its latest error that day. Errors of the same instant count by the greatest message.
    """
    events = log.select(
        F.to_date("log_ts").alias("day"), "layer", "resource", "log_ts", "message", (F.upper(F.trim("status")) == "ERROR").alias("error")
    )
    span = events.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    loads = F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(resource).alias("resource")) for layer, resource in expected])
    wanted = span.select(F.explode(F.sequence("first", "last")).alias("day"), loads.alias("loads")).select("day", F.inline("loads"))
    runs = events.groupBy("day", "layer", "resource").agg(
        F.max(F.when(F.col("error"), F.struct("log_ts", "message"))).alias("failure"),
        F.max(F.when(~F.col("error"), F.col("log_ts"))).alias("other"),
        F.lit(True).alias("ran"),
    )
    failed = F.col("failure").isNotNull() & (F.col("other").isNull() | (F.col("other") <= F.col("failure.log_ts")))
    state = F.when(F.col("ran").isNull(), "missing").when(failed, "failed")
    found = wanted.join(runs, ["day", "layer", "resource"], "left").withColumn("state", state)
    return found.where("state is not null").select("day", "layer", "resource", "state", F.col("failure.message").alias("message"))
