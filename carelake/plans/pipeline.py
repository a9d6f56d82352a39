"""The daily pipeline: raw -> bronze -> silver -> gold, with an audit log and progress record.

``advance`` brings the bronze and silver tables of one resource type up to a
load day. It compares the landed rows of each day with those it took before, and applies
all new days at once with the closed form of the daily rules (see `carelake.operators.history`):
the result equals running the days one by one at ``d 06:00 UTC`` each. Rows that arrived after their day
was finished are found the same way, and the histories of their ids are built anew.

Closed versions and current ones lie in different partitions of a silver table. A daily load adds closed
versions in new files and rewrites only days of current rows that it changes. Finished days are
recorded per layer and type only after their table is stored, so a stopped run resumes
from the stored state and repeats at most the unfinished days, which the operators make idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.clinical import content_hash
from carelake.operators import history as H
from carelake.operators import marts
from carelake.operators.quality import union_all
from carelake.operators.resources import (
    RESOURCE_TYPES,
    cleanse,
    concerns_patient,
    parse_resources,
    spec_for,
    with_payload_columns,
    without_payload_columns,
)
from carelake.sources.tables import RAW_SCHEMA, ensure_utc, read_raw
from carelake.sources.warehouse import Warehouse

RUN_HOUR = 6


def bronze_rows(spark: SparkSession, source_dir: str, resource: str) -> DataFrame:
    """Parsed, kept raw rows of one type (repeats included), typed and hashed."""
    return parse_resources(read_raw(spark, source_dir, resource), resource)


def history_from_openings(openings: DataFrame, resource: str) -> DataFrame:
    """Silver rows from version openings: the cleansed pick plus its validity columns."""
    spec = spec_for(resource)
    return cleanse(openings, resource).select(*spec.silver_columns)


def replay(rows: DataFrame, resource: str, run_hour: int = RUN_HOUR) -> tuple[DataFrame, DataFrame]:
    """(bronze, silver) after applying every load day of ``rows`` in order to empty tables."""
    spec = spec_for(resource)
    openings = H.version_openings(H.day_picks(rows), run_hour=run_hour)
    bronze = H.replay_bronze(None, openings).select(*spec.bronze_columns)
    return bronze, history_from_openings(openings, resource)


# Partition columns of the layer tables.
LAYER_PARTITIONS = {"bronze": ("load_date",), "silver": ("scd_is_current", "load_date")}


@dataclass
class AdvanceResult:
    """What a run did: landed rows it took (repeats and broken ones included), late ones among them, and changes."""

    resource: str
    arrived: int = 0
    late: int = 0
    inserted: int = 0
    changed: int = 0


def side_by_side(load: Callable[[str], object], resources: Iterable[str] = RESOURCE_TYPES) -> list:
    """What ``load`` gives for each resource type. Types share no tables, so the jobs of one fill the cores that another leaves idle."""
    with ThreadPoolExecutor(len(RESOURCE_TYPES)) as pool:
        return list(pool.map(load, resources))


class Pipeline:
    """Stored layers of one deployment, fed from landed raw rows.

    ``source`` is the folder of the raw tables, or a function that gives the raw rows of a resource type.
    """

    def __init__(
        self, spark: SparkSession, source: str | Callable[[str], DataFrame], root: str, as_of=marts.DEFAULT_AS_OF, run_hour: int = RUN_HOUR
    ):
        ensure_utc(spark)
        self.spark = spark
        self.raw = source if callable(source) else lambda resource: read_raw(spark, source, resource)
        self.wh = Warehouse(spark, root)
        self.as_of = as_of
        self.run_hour = run_hour

    # --- bronze and silver ----------------------------------------------------------------

    def advance(self, resource: str, until: dt.date | None = None, layers=("bronze", "silver"), rows: DataFrame | None = None) -> AdvanceResult:
        """Brings bronze and silver of one type up to ``until`` (all landed days when None).

        ``rows`` are parsed rows to take instead of the landed ones; those of finished days are left to ``merge_late``.
        """
        spec = spec_for(resource)
        done = {layer: self.wh.finished(layer, spec.name) for layer in layers}
        together = len({tuple(sorted(days.items())) for days in done.values()}) == 1
        result = AdvanceResult(spec.name)
        for group in [tuple(layers)] if together else [(layer,) for layer in layers]:
            try:
                with self.wh.staging():
                    result = self._load(spec, group, done[group[0]], until, rows)
            except Exception as exc:
                self.wh.log([(spec.name, layer, None, "ERROR", f"{type(exc).__name__}: {exc}") for layer in group])
                raise
        return result

    def _landed_per_day(self, spec, until: dt.date | None, rows: DataFrame | None) -> dict[dt.date, int]:
        if rows is None:
            rows = self.raw(spec.name).select(F.col("load_date").try_cast("date").alias("load_date"))
        counted = rows.where("load_date is not null").groupBy("load_date").count().collect()
        return {day: n for day, n in counted if until is None or day <= until}

    def _load(self, spec, layers: tuple[str, ...], done: dict[dt.date, int], until, rows: DataFrame | None) -> AdvanceResult:
        """One run for layers that finished the same days."""
        last = max(done, default=None)
        landed = self._landed_per_day(spec, until, rows)
        if rows is None:
            taken = {day: n - done.get(day, 0) for day, n in landed.items() if n > done.get(day, 0)}
            rows = parse_resources(self.raw(spec.name), spec.name)
        else:
            taken = {day: n for day, n in landed.items() if last is None or day > last}
        overdue = [day for day in taken if last is not None and day <= last]
        result = AdvanceResult(spec.name, sum(taken.values()), sum(taken[day] for day in overdue))
        fresh = [day for day in taken if day not in overdue]
        if taken or not all(self.wh.exists(layer, spec.key) for layer in layers):
            pending = rows.where(F.col("load_date").between(min(fresh), max(fresh))) if fresh else rows.where("false")
            if overdue:
                late = self.wh.staged(rows.where(F.col("load_date").isin(overdue)).select("fhir_id").distinct())
                known = rows.where(F.col("load_date") <= F.lit(max(last, *taken)))
                self._apply(spec, layers, pending.join(late, "fhir_id", "left_anti"), result, late, known, sum(landed.values()))
            else:
                self._apply(spec, layers, pending, result)
        if until is not None and (last is None or until > last):
            taken.setdefault(until, 0)  # rows of this day or an earlier one are late from now on
        self.wh.mark_finished(layers, spec.name, taken)
        changes = f"inserted={result.inserted} changed={result.changed}"
        message = f"days={len(fresh)} rows={result.arrived} late={result.late} {changes}"
        self.wh.log([(spec.name, layer, result.inserted + result.changed, "SUCCESS", message) for layer in layers])
        return result

    def _apply(
        self,
        spec,
        layers: tuple[str, ...],
        pending: DataFrame,
        result: AdvanceResult,
        redone: DataFrame | None = None,
        known: DataFrame | None = None,
        n_known: int = 0,
    ) -> None:
        """Applies unfinished days to the stored tables, from one pass over their rows.

        The ids in ``redone`` get their whole history anew from the ``known`` rows, at most ``n_known`` if that is given;
        all others go on from their stored state.
        """
        source = "silver" if "silver" in layers else "bronze"
        prior = None
        if self.wh.exists(source, spec.key):
            stored = self.wh.read(source, spec.key)
            prior = H.prior_state(stored.where("scd_is_current") if source == "silver" else stored.withColumn("scd_version", F.lit(0)))

        def opened(rows: DataFrame, count: int, prior: DataFrame | None = None) -> DataFrame:
            """Version openings, moved without what their payloads tell again."""
            hashed = H.gathered(rows, count=count).withColumn("row_hash", content_hash("raw_json"))
            return H.version_openings(H.day_picks(hashed, count=count), prior, run_hour=self.run_hour).drop("row_hash")

        openings = opened(without_payload_columns(pending), result.arrived, prior).withColumn("_redone", F.lit(False))
        if redone is not None:
            anew = opened(without_payload_columns(known).join(redone, "fhir_id", "left_semi"), n_known)
            openings = openings.unionByName(anew.withColumn("_redone", F.lit(True)))
        openings = with_payload_columns(self.wh.staged(openings, "load_date"), spec.name)
        is_new = F.col("_prior_hash").isNull() & (F.col("scd_version") == 1)
        result.inserted, result.changed = openings.where("not _redone").agg(F.count_if(is_new), F.count_if(~is_new)).first()

        bronze = H.replay_bronze(None, openings).select(*spec.bronze_columns)
        silver = history_from_openings(openings, spec.name)
        changes = openings.groupBy("fhir_id").agg(F.max("_redone").alias("_redone"), F.min("scd_start_date").alias("_closes_at"))
        if redone is not None:  # ids without any row left have no openings
            anew = redone.select("fhir_id", F.lit(True).alias("_redone"), F.lit(None).cast("timestamp").alias("_closes_at"))
            changes = changes.where("not _redone").unionByName(anew)
        for layer in layers:
            added = bronze if layer == "bronze" else silver
            if not self.wh.exists(layer, spec.key):
                if layer == "silver":  # a task with both kinds would have twice the partitions, too many to write without sorting payloads
                    added = added.where("scd_is_current").unionByName(added.where("not scd_is_current"))
                self.wh.overwrite(added, layer, spec.key, by=LAYER_PARTITIONS[layer], gathered=True)
                continue
            before = self.wh.read(layer, spec.key)
            changed = F.col("_redone").isNotNull()
            if layer == "silver":
                before = before.where("scd_is_current") if redone is None else before
                changed = changed & (F.col("_redone") | F.col("scd_is_current"))
            self._replace(layer, spec, before.join(changes, "fhir_id", "left"), changed, added)

    def _replace(self, layer: str, spec, before: DataFrame, changed: Column, added: DataFrame) -> None:
        """Puts ``added`` in place of the stored rows that are ``changed``, in one step.

        Current versions that have a successor among the added ones are closed in the same pass over the stored rows.
        Only the partitions that hold changed rows are written again; their values are few and go to the driver.
        """
        by = LAYER_PARTITIONS[layer]
        touched = [tuple(row) for row in before.where(changed).select(*by).distinct().collect()]
        within = F.lit(False)
        for group in {values[:-1] for values in touched}:
            days = [values[-1] for values in touched if values[:-1] == group]
            same_day = F.col("load_date").isin([day for day in days if day]) | (F.col("load_date").isNull() & F.lit(None in days))
            within = within | reduce(Column.__and__, [F.col(c) == value for c, value in zip(by, group)], same_day)
        after = before.where(within)
        if layer == "silver":
            closes = changed & ~F.col("_redone")
            after = after.withColumn("_closes", F.coalesce(closes, F.lit(False))).where(~changed | F.col("_closes"))
            ends = F.when(F.col("_closes"), F.col("_closes_at")).otherwise(F.col("scd_end_date"))
            after = after.withColumns({"scd_end_date": ends, "scd_is_current": F.col("scd_is_current") & ~F.col("_closes")})
        else:
            after = after.where(~changed)
        self.wh.update(after.select(*added.columns).unionByName(added), layer, spec.key, touched)

    def rebuild(self, resource: str, ids: DataFrame, rows: DataFrame, layers=("bronze", "silver")) -> None:
        """Replays the whole history of some ids from parsed ``rows``. All other ids keep their rows."""
        spec = spec_for(resource)
        self._apply(spec, tuple(layers), rows.where("false"), AdvanceResult(spec.name), ids, rows)

    def merge_late(self, resource: str, late: DataFrame, layers=("bronze", "silver")) -> int:
        """Merge parsed rows whose load day was finished before they arrived; returns how many ids they belong to.

        A late row can add, remove or re-date versions, so the whole history of its id is replayed from the
        landed raw rows and the late ones. All other ids keep their rows, and rows known before change nothing.
        """
        spec, redone = spec_for(resource), 0
        last = {layer: max(self.wh.finished(layer, spec.name), default=None) for layer in layers}
        with self.wh.staging():
            for day in sorted({day for day in last.values() if day}):  # layers that finished the same day go together
                group = tuple(layer for layer in layers if last[layer] == day)
                overdue = late.where(F.col("load_date") <= F.lit(day))
                ids = self.wh.staged(overdue.select("fhir_id").distinct())
                redone = ids.count()
                if redone:
                    landed = parse_resources(self.raw(spec.name), spec.name).where(F.col("load_date") <= F.lit(day))
                    self.rebuild(spec.name, ids, landed.unionByName(overdue), group)
                    self.wh.log([(spec.name, layer, redone, "SUCCESS", f"late rows of {redone} resources merged") for layer in group])
        return redone

    # --- raw copies and erasure -----------------------------------------------------------

    def keep_raw(self) -> None:
        """Stores the landed rows of all types as raw tables of this deployment, which it reads from then on."""
        side_by_side(lambda resource: self.wh.overwrite(self.raw(resource), "raw", spec_for(resource).key))
        self.raw = lambda resource: self.wh.read("raw", spec_for(resource).key, RAW_SCHEMA.names)

    def erase_patient(self, patient: str) -> DataFrame:
        """Removes a patient, and all that refers to them, from the stored raw, bronze, silver and gold tables.

        The tables end as if the rows had never landed: histories of resources that referred to the patient for a time
        only are built anew from their other rows. Broken payloads go if the id occurs anywhere in them. Needs ``keep_raw``.
        Returns the rows of each stored table before and after. Files that earlier sessions replaced may
        still hold the patient; they can't be removed here, so the audit log names them in a WARNING.
        """
        before = self.table_sizes(raw=True)

        def erase(resource: str) -> None:
            spec = spec_for(resource)
            with self.wh.staging():
                marked = self.raw(spec.name).withColumn("_gone", concerns_patient(F.lit(spec.name), patient))
                days = [tuple(row) for row in marked.where("_gone").select("load_date").distinct().collect()]
                ids = self.wh.staged(parse_resources(marked.where("_gone"), spec.name).select("fhir_id").distinct())
                left = marked.where("not _gone").drop("_gone")
                self.rebuild(spec.name, ids, parse_resources(left, spec.name))
                self.wh.update(left.where(F.col("load_date").isin([day for day, in days])), "raw", spec.key, days, gathered=True)
            self.wh.log([(spec.name, layer, None, "SUCCESS", "rows of one patient erased") for layer in ("raw", "bronze", "silver")])

        side_by_side(erase)
        self.publish_gold()
        after = self.table_sizes(raw=True).withColumnRenamed("row_count", "rows_after")
        tables = [(layer, name) for layer, name, _ in before.collect()]
        if old := [folder for layer, name in tables for folder in self.wh.leftovers(layer, name)]:
            self.wh.log([("Patient", "raw", len(old), "WARNING", "remove by hand what earlier sessions replaced: " + " ".join(old))])
        return before.withColumnRenamed("row_count", "rows_before").join(after, ["layer", "table_name"])

    # --- gold -----------------------------------------------------------------------------

    def silver(self, resource: str) -> DataFrame:
        spec = spec_for(resource)
        return self.wh.read("silver", spec.key, spec.silver_columns)

    def bronze(self, resource: str) -> DataFrame:
        spec = spec_for(resource)
        return self.wh.read("bronze", spec.key, spec.bronze_columns)

    def publish_gold(self, tables: list[str] | None = None) -> DataFrame:
        """Rebuilds gold tables from current silver, registers them for SQL, returns their row counts.

        ``tables`` limits the build to some tables and what they are built from.
        Tables are built in dependency order, each from the stored tables before
        it, so no plan is computed twice. A missing silver table stops the build
        before anything is written; any other failure is logged and the later tables
        are still built before it is raised.
        """
        wanted = set(tables or marts.GOLD_TABLES)
        for t in list(wanted):
            wanted.update(GOLD_DEPENDS.get(t, ()))
        order = [t for t in marts.GOLD_TABLES if t in wanted]
        current = {r: marts.current_rows(self.silver(r)) for r in RESOURCE_TYPES if any(GOLD_SOURCES.get(t) == r for t in order)}
        builders = {
            "gold_patient_profile": lambda: marts.patient_profile(current["Patient"], self.as_of),
            "gold_encounter_fact": lambda: marts.encounter_fact(current["Encounter"], self.gold("gold_patient_profile")),
            "gold_observation_fact": lambda: marts.observation_fact(current["Observation"]),
            "gold_condition_fact": lambda: marts.condition_fact(current["Condition"]),
            "gold_patient_summary": lambda: marts.patient_summary(*(self.gold(t) for t in GOLD_INPUTS)),
            "gold_condition_prevalence": lambda: marts.condition_prevalence(self.gold("gold_condition_fact")),
        }
        counts, failed = [], {}
        for table_name in order:
            try:
                self.wh.overwrite(builders[table_name](), "gold", table_name, by=())
                stored = self.gold(table_name)
                stored.createOrReplaceTempView(table_name)
                n = stored.count()
            except Exception as exc:
                failed[table_name] = exc
                self.wh.log([(table_name, "gold", None, "ERROR", f"{type(exc).__name__}: {exc}")])
                continue
            counts.append((table_name, n))
            self.wh.log([(table_name, "gold", n, "SUCCESS", "")])
        if failed:
            raise RuntimeError(f"gold tables failed: {', '.join(failed)}") from next(iter(failed.values()))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def gold(self, table_name: str) -> DataFrame:
        return self.wh.read("gold", table_name)

    # --- everything -----------------------------------------------------------------------

    def refresh_all(self, until: dt.date | None = None) -> DataFrame:
        """Every landed day through bronze, silver and gold; one row per stored table with its size.

        A failing table is logged as ERROR and the others continue; the run raises at its end.
        """
        failures = []

        def load(r: str) -> None:
            try:
                self.advance(r, until)
            except Exception as exc:
                failures.append((r, exc))

        side_by_side(load)
        try:
            self.publish_gold()
        except Exception as exc:
            failures.append(("gold", exc))
            self.wh.log([("gold", "gold", None, "ERROR", f"{type(exc).__name__}: {exc}")])
        if failures:
            names = ", ".join(n for n, _ in failures)
            raise RuntimeError(f"refresh failed for {names}") from failures[0][1]
        return self.table_sizes()

    def table_sizes(self, raw: bool = False) -> DataFrame:
        """The rows of each stored table, counted in one job."""
        layers = ("raw", "bronze", "silver") if raw else ("bronze", "silver")
        names = [(layer, spec_for(r).key) for layer in layers for r in RESOURCE_TYPES] + [("gold", t) for t in marts.GOLD_TABLES]
        counts = [
            self.wh.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
            for layer, name in names
        ]
        return self.spark.createDataFrame(union_all(counts).collect(), "layer string, table_name string, row_count bigint")


GOLD_INPUTS = ("gold_patient_profile", "gold_encounter_fact", "gold_observation_fact", "gold_condition_fact")
# gold table -> the gold tables it is built from
GOLD_DEPENDS = {
    "gold_encounter_fact": ("gold_patient_profile",),
    "gold_patient_summary": GOLD_INPUTS,
    "gold_condition_prevalence": ("gold_condition_fact",),
}
# gold table -> the resource type whose current silver rows it reads
GOLD_SOURCES = {
    "gold_patient_profile": "Patient",
    "gold_encounter_fact": "Encounter",
    "gold_observation_fact": "Observation",
    "gold_condition_fact": "Condition",
}


def silver_needed(tables) -> list[str]:
    """Resource types whose silver tables the given gold tables need."""
    wanted = set(tables)
    for t in list(wanted):
        wanted.update(GOLD_DEPENDS.get(t, ()))
    return [r for r in RESOURCE_TYPES if any(GOLD_SOURCES.get(t) == r for t in wanted)]

