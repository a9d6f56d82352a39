"""Courses of care over current records and histories: timelines, stays, readmissions, cohorts and trends.

A patient may hold a large part of all events, so windows over a patient's events are cut into spans of time;
what crosses a span is carried over by one row per span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import duration_hours

INPATIENT_CLASSES = ("IMP", "ACUTE", "NONAC")
READMISSION_DAYS = 30
SPAN_LEVELS = 24  # lengths of the spans that observation_visits looks up: 1 microsecond to 2.2 years, each 4 times the last


def month_of(time: Column | str) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(F.to_date(time), "month")


def inpatient(encounters: DataFrame) -> DataFrame:
    """Encounters of an inpatient class, with the class in capitals and without outer spaces."""
    named = encounters.withColumn("encounter_class", F.upper(F.trim("class_code")))
    return named.where(F.col("encounter_class").isin(*INPATIENT_CLASSES))


def patient_timeline(encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """All events of each patient in order, with the days between the end of earlier stays and the start of each encounter.

    Undated events come last; ties go by type and id. The gap counts from the latest end so far, so a short stay inside a
    longer one opens none. An end that is missing or before its own start counts as that start.
    """
    start, end = F.col("period_start"), F.col("period_end")

    def events(rows: DataFrame, kind: str, time: str, name: str, until: Column) -> DataFrame:
        return rows.where("patient_id is not null").select(
            "patient_id",
            F.col(time).alias("event_time"),
            F.lit(kind).alias("event_type"),
            F.col("fhir_id").alias("event_id"),
            F.col(name).alias("event_name"),
            until.alias("until"),
        )

    never = F.lit(None).cast("timestamp")
    all_events = (
        events(encounters, "encounter", "period_start", "type_display", F.when(end >= start, end).otherwise(start))
        .unionByName(events(observations, "observation", "effective_dt", "code_display", never))
        .unionByName(events(conditions, "condition", "onset_datetime", "code_display", never))
        .withColumn("month", F.coalesce(month_of("event_time"), F.lit(dt.date(9999, 12, 31))))
    )
    before = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (
        all_events.groupBy("patient_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.max("until").alias("until"))
        .select(
            "patient_id", "month", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"), F.max("until").over(before).alias("carried")
        )
    )
    in_order = Window.partitionBy("patient_id", "month").orderBy(F.asc_nulls_last("event_time"), "event_type", "event_id")
    latest = F.greatest(F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), "carried")
    placed = all_events.join(months, ["patient_id", "month"]).withColumns(
        {"position": F.row_number().over(in_order) + F.col("skipped"), "latest": latest}
    )
    days = (F.unix_micros("event_time") - F.unix_micros("latest")) / F.lit(86_400e6)
    gap = F.when((F.col("event_type") == "encounter") & days.isNotNull(), F.greatest(days, F.lit(0.0)))
    return placed.select("patient_id", "position", "event_time", "event_type", "event_id", "event_name", gap.alias("gap_days"))


def inpatient_readmissions(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per month of discharge: discharges, and how many were followed by another admission of the patient within ``days``.

    Time is cut into spans of ``days``; an admission is put into its own span and the one before, where each discharge
    looks for the next admission after it.
    """
    span = days * 86_400_000_000
    stays = inpatient(encounters).where("patient_id is not null and period_start is not null")
    started = stays.where(F.col("status").isin("finished", "in-progress")).select(
        "patient_id", F.unix_micros("period_start").alias("at"), F.lit(True).alias("admitted"), F.lit(None).cast("date").alias("month")
    )
    started = started.withColumn("span", F.explode(F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) - 1)))
    ended = stays.where("status = 'finished' and period_end >= period_start").select(
        "patient_id", F.unix_micros("period_end").alias("at"), F.lit(False).alias("admitted"), month_of("period_end").alias("month")
    )
    ended = ended.withColumn("span", F.floor(F.col("at") / span))
    # From late to early, a discharge before the admissions of its own instant: those are no readmissions.
    later = Window.partitionBy("patient_id", "span").orderBy(F.desc("at"), "admitted").rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.col("admitted"), F.col("at")), ignorenulls=True).over(later)
    seen = ended.unionByName(started).withColumn("following", following).where("not admitted")
    counted = seen.groupBy("month").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(F.col("following") - F.col("at") <= span).alias("readmitted")
    )
    return counted.withColumn("rate", F.col("readmitted") / F.col("discharges"))


def encounter_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Per inpatient class and month of start: finished stays with the exact median and 90th percentile of their hours.

    Lengths have two decimals, so a group keeps one counter for each of a bounded number of lengths.
    """
    hours = duration_hours("period_start", "period_end")
    stays = inpatient(encounters).where("status = 'finished'").withColumn("hours", hours).where("hours >= 0")
    return stays.groupBy("encounter_class", month_of("period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile("hours", F.lit(0.5)).alias("median_hours"),
        F.percentile("hours", F.lit(0.9)).alias("p90_hours"),
    )


def inpatient_census(encounters: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per UTC day: inpatients admitted, discharged and present at its end, and the greatest number present at once.

    A stay is present from its start up to, but not at, its end; those in progress have no end. Changes are
    added up within each day, and one row per day carries the number over.
    """
    stays = inpatient(encounters).where("period_start is not null")
    stays = stays.where("status = 'in-progress' or (status = 'finished' and period_end >= period_start)")
    changes = stays.select(F.col("period_start").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("went")).unionByName(
        stays.where("status = 'finished'").select(F.col("period_end").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("went"))
    )
    day = F.greatest(F.to_date("at"), F.lit(first - dt.timedelta(days=1)))
    days = encounters.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    midnights = days.select("day", F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("came"), F.lit(0).alias("went"))
    changes = changes.withColumn("day", day).where(F.col("day") <= F.lit(last)).unionByName(midnights)
    moments = changes.groupBy("day", "at").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    change = F.col("came") - F.col("went")
    present = F.sum(change).over(Window.partitionBy("day").orderBy("at"))
    daily = (
        moments.withColumn("present", present)
        .groupBy("day")
        .agg(F.sum("came").alias("admissions"), F.sum("went").alias("discharges"), F.max("present").alias("highest"))
    )
    # One row per day is left, so a single window can carry the number of inpatients over.
    at_end = F.sum(F.col("admissions") - F.col("discharges")).over(Window.orderBy("day"))
    return (
        daily.withColumn("present_at_end", at_end)
        .withColumn("peak", F.col("highest") + F.col("present_at_end") - F.col("admissions") + F.col("discharges"))
        .where(F.col("day") >= F.lit(first))
        .select("day", "admissions", "discharges", "present_at_end", "peak")
    )


def condition_trend(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per month and condition code: conditions active at the month's end as the history stood then, and their patients.

    ``first`` and ``last`` are the first days of the first and last month. One pass serves all months.
    """
    ends = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    started, ended = F.col("scd_start_date"), F.col("scd_end_date")

    def stands(month: Column) -> Column:
        instant = F.add_months(month, 1).cast("timestamp")
        return (started <= instant) & (ended.isNull() | (ended > instant))

    active = history.where("clinical_status = 'active'")
    months = active.select("code_system", "code_value", "patient_id", F.explode(F.filter(ends, stands)).alias("month"))
    return months.groupBy("month", "code_system", "code_value").agg(
        F.count(F.lit(1)).alias("active_cases"), F.count_distinct("patient_id").alias("patients")
    )


def condition_onset_cohorts(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per year of the first active condition: patients, and their encounters that began after it."""
    active = conditions.where("clinical_status = 'active' and patient_id is not null and onset_datetime is not null")
    first = active.groupBy("patient_id").agg(F.min("onset_datetime").alias("onset")).withColumn("onset_year", F.year("onset"))
    later = encounters.join(first, "patient_id").where("period_start > onset").groupBy("onset_year").count()
    patients = first.groupBy("onset_year").agg(F.count(F.lit(1)).alias("patients"))
    return patients.join(later, "onset_year", "left").select(
        "onset_year", "patients", F.coalesce("count", F.lit(0)).alias("later_encounters")
    )


def _spans(start: Column, end: Column, level: Column) -> Column:
    """Of the spans of 4^level microseconds, those that tile the time from ``start`` to before ``end`` with all other levels.

    Spans whose span one level up fits as well are left to that level.
    """

    def inside(span: Column) -> Column:
        up = F.floor(span / 4) * 4
        return (span >= low) & (span < high) & ((level == SPAN_LEVELS - 1) | (up < low) | (up + 4 > high))

    low = -F.call_function("shiftright", -start, 2 * level)
    high = F.call_function("shiftright", end, 2 * level)
    edges = F.array(low, low + 1, low + 2, high - 3, high - 2, high - 1)
    spans = F.when((level == SPAN_LEVELS - 1) & (low < high), F.sequence(low, high - 1)).otherwise(edges)
    return F.array_distinct(F.filter(spans, inside))


def observation_visits(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each observation with its visit: the encounter it names, else the latest begun of those that were going on at its time.

    Encounters without a start or end, and those planned, cancelled or entered in error, are only visits where they are named.
    Each encounter's time is tiled by spans of many lengths, and a patient's span keeps its latest encounter alone. An
    observation looks up the one span of each length that holds its time, so overlapping encounters never multiply rows.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(SPAN_LEVELS - 1)))
    held = encounters.where("patient_id is not null and period_start <= period_end").where(
        F.coalesce(~F.col("status").isin("planned", "cancelled", "entered-in-error"), F.lit(True))
    )
    latest = (
        held.select("patient_id", "period_start", "period_end", "fhir_id", levels.alias("level"))
        .withColumn("span", F.explode(_spans(F.unix_micros("period_start"), F.unix_micros("period_end") + 1, F.col("level"))))
        .groupBy("patient_id", "level", "span")
        .agg(F.max(F.struct("period_start", "fhir_id")).alias("visit"))
    )
    asked = observations.where("encounter_id is null and patient_id is not null and effective_dt is not null")
    asked = asked.select("patient_id", "fhir_id", "effective_dt", levels.alias("level")).withColumn(
        "span", F.call_function("shiftright", F.unix_micros("effective_dt"), 2 * F.col("level"))
    )
    inferred = asked.join(latest, ["patient_id", "level", "span"]).groupBy("fhir_id").agg(F.max("visit")["fhir_id"].alias("inferred"))
    source = F.when(F.col("encounter_id").isNotNull(), "stated").when(F.col("inferred").isNotNull(), "inferred").otherwise("none")
    return observations.join(inferred, "fhir_id", "left").select(
        F.col("fhir_id").alias("observation_id"),
        "patient_id",
        F.col("effective_dt").alias("obs_datetime"),
        F.coalesce("encounter_id", "inferred").alias("visit_id"),
        source.alias("visit_source"),
    )
