"""DuckDB SQL stating what some jobs return, over the landed tables registered as views by name.

The SQL restates each job's rules directly (JSON paths, window picks, the
day-by-day upsert as consecutive-change detection), independently of the
Spark operators, so the two can be compared on the same tables.
"""

from __future__ import annotations

RAW_VIEWS = {
    "Patient": "raw_patient",
    "Encounter": "raw_encounter",
    "Observation": "raw_observation",
    "Condition": "raw_condition",
}

ALL_RAW = " union all ".join(f"select * from {v}" for v in RAW_VIEWS.values())

# Extracted bronze fields per type: column -> DuckDB expression over the parsed JSON `j`.
_CODE = "json_extract_string(j, '$.code.coding[0].{}')"
BRONZE_FIELDS = {
    "Patient": {
        "gender": "json_extract_string(j, '$.gender')",
        "birth_date": "json_extract_string(j, '$.birthDate')",
        "active": "case when json_type(j, '$.active') = 'BOOLEAN' then json_extract_string(j, '$.active')::boolean end",
        "family_name": "json_extract_string(j, '$.name[0].family')",
        "given_names": "json_extract_string(j, '$.name[0].given')",
        "language": "json_extract_string(j, '$.communication[0].language.coding[0].code')",
    },
    "Encounter": {
        "status": "json_extract_string(j, '$.status')",
        "class_code": "json_extract_string(j, '$.class.code')",
        "patient_ref": "json_extract_string(j, '$.subject.reference')",
        "period_start": "json_extract_string(j, '$.period.start')",
        "period_end": "json_extract_string(j, '$.period.end')",
        "type_display": "json_extract_string(j, '$.type[0].coding[0].display')",
    },
    "Observation": {
        "status": "json_extract_string(j, '$.status')",
        "code_system": _CODE.format("system"),
        "code_value": _CODE.format("code"),
        "code_display": _CODE.format("display"),
        "patient_ref": "json_extract_string(j, '$.subject.reference')",
        "encounter_ref": "json_extract_string(j, '$.encounter.reference')",
        "effective_dt": "json_extract_string(j, '$.effectiveDateTime')",
        "value_quantity": "case when json_type(j, '$.valueQuantity.value') in ('BIGINT', 'UBIGINT', 'DOUBLE') "
        "then json_extract_string(j, '$.valueQuantity.value')::double end",
        "value_unit": "json_extract_string(j, '$.valueQuantity.unit')",
        "value_string": "json_extract_string(j, '$.valueString')",
    },
    "Condition": {
        "clinical_status": "json_extract_string(j, '$.clinicalStatus.coding[0].code')",
        "verification_status": "json_extract_string(j, '$.verificationStatus.coding[0].code')",
        "code_system": _CODE.format("system"),
        "code_value": _CODE.format("code"),
        "code_display": _CODE.format("display"),
        "patient_ref": "json_extract_string(j, '$.subject.reference')",
        "encounter_ref": "json_extract_string(j, '$.encounter.reference')",
        "onset_datetime": "json_extract_string(j, '$.onsetDateTime')",
        "recorded_date": "json_extract_string(j, '$.recordedDate')",
    },
}

_ISO = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$"


def _instant(x: str) -> str:
    """ISO-8601 text -> UTC timestamp; partial dates are padded to midnight UTC of their first day."""
    padded = (
        f"case when length({x}) = 4 then {x} || '-01-01T00:00:00Z' when length({x}) = 7 then {x} || '-01T00:00:00Z' "
        f"when length({x}) = 10 then {x} || 'T00:00:00Z' "
        f"when regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') then {x} else {x} || 'Z' end"
    )
    return f"case when regexp_matches({x}, '{_ISO}') then cast(try_cast(({padded}) as timestamptz) as timestamp) end"


def _leading_date(x: str) -> str:
    return f"case when regexp_matches(substr({x}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') then try_cast(substr({x}, 1, 10) as date) end"


def _ref_id(x: str, kind: str) -> str:
    return f"nullif(regexp_extract({x}, '(^|/){kind}/([^/]*)', 2), '')"


def kept_sql(resource: str) -> str:
    """Raw rows of one type that parsing keeps, with extracted fields and typed provenance."""
    fields = ",\n  ".join(f"{expr} as {name}" for name, expr in BRONZE_FIELDS[resource].items())
    return f"""
select json_extract_string(j, '$.id') as fhir_id,
  {fields},
  raw_json, cast(extraction_timestamp as timestamp) as extraction_timestamp, api_url_or_params,
  cast(load_date as date) as load_date, resource_type, sha256(raw_json) as row_hash
from (select *, try_cast(raw_json as json) as j from {RAW_VIEWS[resource]})
where json_type(j) = 'OBJECT' and json_extract_string(j, '$.id') is not null
  and coalesce(json_extract_string(j, '$.resourceType') = '{resource}', true)"""


def versions_sql(resource: str) -> str:
    """All history versions of one type: day picks, then a version at every change of hash."""
    cols = ["fhir_id", *BRONZE_FIELDS[resource], "raw_json", "extraction_timestamp", "api_url_or_params", "load_date", "resource_type", "row_hash"]
    col_list = ", ".join(cols)
    return f"""
with kept as ({kept_sql(resource)}),
picks as (
  select * from kept
  qualify row_number() over (partition by fhir_id, load_date
                             order by extraction_timestamp desc nulls last, row_hash desc, api_url_or_params desc) = 1),
flagged as (select *, lag(row_hash) over (partition by fhir_id order by load_date) as prev_hash from picks),
opened as (select * from flagged where prev_hash is null or prev_hash <> row_hash)
select {col_list},
  load_date + interval 6 hour as scd_start_date,
  lead(load_date + interval 6 hour) over (partition by fhir_id order by load_date) as scd_end_date,
  lead(load_date) over (partition by fhir_id order by load_date) is null as scd_is_current,
  cast(row_number() over (partition by fhir_id order by load_date) as integer) as scd_version
from opened"""


def bronze_sql(resource: str) -> str:
    cols = ["fhir_id", *BRONZE_FIELDS[resource], "raw_json", "extraction_timestamp", "api_url_or_params", "load_date", "resource_type", "row_hash"]
    return f"select {', '.join(cols)} from ({versions_sql(resource)}) where scd_is_current"


SILVER_CLEANSING = {
    "Patient": {
        "gender": "lower(trim(gender, ' '))",
        "birth_date": _leading_date("birth_date"),
        "active": "coalesce(active, true)",
        "family_name": "array_to_string(list_transform(string_split(lower(trim(family_name, ' ')), ' '), "
        "lambda w: upper(w[1]) || w[2:]), ' ')",
    },
    "Encounter": {
        "status": "lower(trim(status, ' '))",
        "period_start": _instant("period_start"),
        "period_end": _instant("period_end"),
    },
    "Observation": {"status": "lower(trim(status, ' '))", "effective_dt": _instant("effective_dt")},
    "Condition": {
        "clinical_status": "lower(trim(clinical_status, ' '))",
        "onset_datetime": _instant("onset_datetime"),
        "recorded_date": _leading_date("recorded_date"),
    },
}
ADDED_IDS = {
    "Patient": {},
    "Encounter": {"patient_id": _ref_id("patient_ref", "Patient")},
    "Observation": {"patient_id": _ref_id("patient_ref", "Patient"), "encounter_id": _ref_id("encounter_ref", "Encounter")},
    "Condition": {"patient_id": _ref_id("patient_ref", "Patient"), "encounter_id": _ref_id("encounter_ref", "Encounter")},
}


def silver_sql(resource: str) -> str:
    cleansing = SILVER_CLEANSING[resource]
    cols = []
    for c in ["fhir_id", *BRONZE_FIELDS[resource], "raw_json", "extraction_timestamp", "api_url_or_params", "load_date", "resource_type", "row_hash"]:
        cols.append(f"{cleansing[c]} as {c}" if c in cleansing else c)
    cols += [f"{expr} as {name}" for name, expr in ADDED_IDS[resource].items()]
    cols += ["scd_start_date", "scd_end_date", "scd_is_current", "scd_version"]
    return f"select {', '.join(cols)} from ({versions_sql(resource)})"


CONDITION_FACT = f"""
select fhir_id as condition_id, patient_id, encounter_id, clinical_status, verification_status,
  code_system as condition_code_system, code_value as condition_code, code_display as condition_name,
  onset_datetime, recorded_date, load_date
from ({silver_sql('Condition')}) where scd_is_current"""

CONDITION_PREVALENCE = f"""
select condition_code, condition_name, condition_code_system, count(*) as total_cases,
  count(distinct patient_id) as unique_patients,
  cast(sum(case when clinical_status = 'active' then 1 else 0 end) as bigint) as active_cases,
  min(onset_datetime) as earliest_onset, max(onset_datetime) as latest_onset
from ({CONDITION_FACT}) group by all"""

INGEST_COUNTS = f"""
select resource_type, cast(load_date as date) as load_date, count(*) as entry_count,
  count(distinct (bundle_id, page_number)) as page_count
from ({ALL_RAW}) group by all"""

MEMBER_CENSUS = f"""
select resource_type, member, count(*) as row_count
from (select distinct rid, resource_type, unnest(json_keys(j)) as member
      from (select row_number() over () as rid, resource_type, try_cast(raw_json as json) as j from ({ALL_RAW}))
      where json_type(j) = 'OBJECT')
group by all"""

SAME_DAY_DUPLICATES = f"""
select resource_type, json_extract_string(j, '$.id') as fhir_id, cast(load_date as date) as load_date,
  count(*) as row_count, count(distinct raw_json) as distinct_payloads, count(distinct (bundle_id, page_number)) as distinct_pages
from (select *, try_cast(raw_json as json) as j from ({ALL_RAW}))
where json_type(j) = 'OBJECT' and json_extract_string(j, '$.id') is not null
group by all having count(*) >= 2"""

_LAST_UPDATED = _instant("json_extract_string(j, '$.meta.lastUpdated')")

LATE_ARRIVALS = f"""
with r as (
  select resource_type, cast(load_date as date) as ld, cast({_LAST_UPDATED} as date) as lu
  from (select *, try_cast(raw_json as json) as j from ({ALL_RAW})) where json_type(j) = 'OBJECT')
select resource_type, ld as load_date, count(*) as considered_rows,
  cast(sum(case when lu < ld - 2 then 1 else 0 end) as bigint) as late_rows,
  cast(max(case when lu < ld - 2 then ld - lu end) as integer) as max_lag_days
from r where lu is not null group by all"""

UPDATED_WINDOW = f"""
select distinct resource_type, json_extract_string(j, '$.id') as fhir_id,
  json_extract_string(j, '$.meta.versionId') as version_id, {_LAST_UPDATED} as last_updated
from (select *, try_cast(raw_json as json) as j from ({ALL_RAW}))
where json_type(j) = 'OBJECT' and json_extract_string(j, '$.id') is not null
  and cast({_LAST_UPDATED} as date) between date '2026-09-01' and date '2026-09-03'"""

MALFORMED_RESOURCES = f"""
select resource_type, cast(load_date as date) as load_date, extraction_timestamp,
  case when json_type(j) is distinct from 'OBJECT' then 'malformed_json'
       when json_extract_string(j, '$.resourceType') is not null and json_extract_string(j, '$.resourceType') <> resource_type then 'wrong_type'
       else 'missing_id' end as reason,
  raw_json
from (select *, try_cast(raw_json as json) as j from ({ALL_RAW}))
where json_type(j) is distinct from 'OBJECT'
   or (json_extract_string(j, '$.resourceType') is not null and json_extract_string(j, '$.resourceType') <> resource_type)
   or json_extract_string(j, '$.id') is null"""

RECENT_LOG_EVENTS = """
select log_ts, resource, layer, records_count, status, message from run_log
order by log_ts desc, layer, resource limit 20"""

LOG_ALERT_WINDOWS = """
select cast(log_ts as date) as day, layer, resource,
  cast(sum(case when status = 'ERROR' then 1 else 0 end) as bigint) as error_events,
  cast(sum(case when status = 'WARNING' then 1 else 0 end) as bigint) as warning_events
from run_log where status in ('ERROR', 'WARNING') group by all"""


def _version_census() -> str:
    parts = [
        f"select '{r}' as resource_type, versions, count(*) as key_count from "
        f"(select fhir_id, count(*) as versions from ({versions_sql(r)}) group by fhir_id) group by all"
        for r in RAW_VIEWS
    ]
    return " union all ".join(parts)



def _current(resource: str) -> str:
    return f"(select * from ({silver_sql(resource)}) where scd_is_current)"


PATIENT_PROFILE = f"""
select fhir_id as patient_id, family_name, given_names, gender, birth_date as date_of_birth,
  cast(floor((date '2026-12-01' - birth_date) / 365.25) as bigint) as age_years,
  active, language, extraction_timestamp, load_date, scd_version
from {_current('Patient')}"""

# round(s / 3600, 2) with halves away from zero, in integer arithmetic on whole seconds
_SECONDS = "(epoch(period_end)::bigint - epoch(period_start)::bigint)"
_HOURS = f"sign({_SECONDS}) * ((abs({_SECONDS}) * 100 + 1800) // 3600) / 100.0"

ENCOUNTER_FACT = f"""
select e.patient_id, e.fhir_id as encounter_id, e.status as encounter_status, e.class_code as encounter_class,
  e.type_display as encounter_type, e.period_start as encounter_start, e.period_end as encounter_end,
  {_HOURS} as duration_hours, e.load_date, p.gender, p.age_years, p.family_name
from {_current('Encounter')} e left join ({PATIENT_PROFILE}) p on e.patient_id = p.patient_id"""

OBSERVATION_FACT = f"""
select fhir_id as observation_id, patient_id, encounter_id, status as obs_status, code_system as obs_code_system,
  code_value as obs_code, code_display as obs_name, effective_dt as obs_datetime, value_quantity as numeric_value,
  value_unit as unit, value_string as string_value, load_date
from {_current('Observation')}"""

PATIENT_SUMMARY = f"""
with p as ({PATIENT_PROFILE}),
e as (select patient_id, count(*) as n, min(encounter_start) as f, max(encounter_start) as l
      from ({ENCOUNTER_FACT}) group by patient_id),
o as (select patient_id, count(*) as n from ({OBSERVATION_FACT}) group by patient_id),
c as (select patient_id, count(*) as n, list_sort(list(condition_name) filter (where condition_name is not null)) as names
      from ({CONDITION_FACT}) where clinical_status = 'active' group by patient_id)
select p.*, coalesce(e.n, 0) as total_encounters, e.f as first_encounter_date, e.l as latest_encounter_date,
  coalesce(o.n, 0) as total_observations, coalesce(c.n, 0) as active_conditions,
  case when c.n is null then null else coalesce(c.names, []) end as condition_list
from p left join e using (patient_id) left join o using (patient_id) left join c using (patient_id)"""

TOP_CONDITIONS = f"""
select condition_name, total_cases, unique_patients, active_cases from ({CONDITION_PREVALENCE})
order by total_cases desc, condition_code nulls first, condition_name nulls first, condition_code_system nulls first
limit 10"""

GENDER_DISTRIBUTION = f"""
select gender, count(*) as patient_count, avg(age_years) as avg_age, cast(sum(total_encounters) as bigint) as total_encounters
from ({PATIENT_SUMMARY}) group by gender"""

ENCOUNTER_DURATION_STATS = f"""
select encounter_class, count(*) as total,
  sign(avg(duration_hours)) * floor(abs(avg(duration_hours)) * 100 + 0.5 + 1e-9) / 100 as avg_hours,
  max(duration_hours) as max_hours
from ({ENCOUNTER_FACT}) where duration_hours is not null group by encounter_class"""

OBSERVATION_VALUE_STATS = f"""
select obs_code_system, obs_code, unit, count(*) as n, min(numeric_value) as min_value, max(numeric_value) as max_value,
  avg(numeric_value) as mean_value, stddev_samp(numeric_value) as stddev_value
from ({OBSERVATION_FACT}) where numeric_value is not null group by all"""

ENCOUNTER_MONTHLY_VOLUME = f"""
select date_trunc('month', encounter_start)::date as month, encounter_class, count(*) as encounters,
  count(distinct patient_id) as patients
from ({ENCOUNTER_FACT}) where encounter_start is not null group by all"""

NEGATIVE_DURATION_ENCOUNTERS = f"""
select encounter_id, patient_id, encounter_start, encounter_end, duration_hours
from ({ENCOUNTER_FACT}) where duration_hours < 0"""

ORPHAN_ENCOUNTERS = f"""
select encounter_id, patient_id, encounter_start, encounter_status from ({ENCOUNTER_FACT}) e
where patient_id is not null and not exists (select 1 from ({PATIENT_PROFILE}) p where p.patient_id = e.patient_id)"""

CODE_DISPLAY_VARIANTS = f"""
select condition_code_system, condition_code, count(*) as facts, count(distinct condition_name) as display_count,
  coalesce(list_sort(list(distinct condition_name) filter (where condition_name is not null)), []) as displays
from ({CONDITION_FACT}) group by all"""

LATEST_OBSERVATION = f"""
select patient_id, obs_code, observation_id, obs_datetime, numeric_value, unit, string_value
from ({OBSERVATION_FACT})
where patient_id is not null and obs_code is not null and obs_datetime is not null
qualify row_number() over (partition by patient_id, obs_code order by obs_datetime desc, observation_id desc) = 1"""

OBSERVATIONS_PER_ENCOUNTER = f"""
select o.encounter_id, count(*) as observation_count, count(distinct obs_code) as distinct_codes,
  min(obs_datetime) as first_obs, max(obs_datetime) as last_obs,
  bool_or(e.encounter_id is not null) as known_encounter
from ({OBSERVATION_FACT}) o left join (select distinct encounter_id from ({ENCOUNTER_FACT})) e using (encounter_id)
where o.encounter_id is not null group by o.encounter_id"""

CONDITION_COOCCURRENCE = f"""
with s as (select distinct patient_id, condition_code from ({CONDITION_FACT})
           where clinical_status = 'active' and patient_id is not null and condition_code is not null)
select a.condition_code as code_a, b.condition_code as code_b, count(*) as patients
from s a join s b on a.patient_id = b.patient_id and a.condition_code < b.condition_code
group by all"""

HISTORY_AS_OF = f"""
select fhir_id, scd_version, row_hash, gender, birth_date, active, family_name from ({silver_sql('Patient')})
where scd_start_date <= timestamp '2026-09-15 12:00:00'
  and (scd_end_date is null or scd_end_date > timestamp '2026-09-15 12:00:00')"""

REFETCH_STATS = f"""
with kept as (
  select resource_type, json_extract_string(j, '$.id') as fhir_id, cast(load_date as date) as ld,
    cast(extraction_timestamp as timestamp) as ts, sha256(raw_json) as h, api_url_or_params as u
  from (select *, try_cast(raw_json as json) as j from ({ALL_RAW}))
  where json_type(j) = 'OBJECT' and json_extract_string(j, '$.id') is not null
    and coalesce(json_extract_string(j, '$.resourceType') = resource_type, true)),
picks as (select * from kept qualify row_number() over (partition by resource_type, fhir_id, ld order by ts desc nulls last, h desc, u desc) = 1),
f as (select *, lag(h) over (partition by resource_type, fhir_id order by ld) as prev from picks)
select resource_type, ld as load_date, count(*) as ids,
  cast(sum(case when prev is null then 1 else 0 end) as bigint) as new_ids,
  cast(sum(case when prev is not null and prev <> h then 1 else 0 end) as bigint) as changed,
  cast(sum(case when prev = h then 1 else 0 end) as bigint) as unchanged
from f group by all"""

HISTORY_BACKFILL = " union all ".join(
    f"""select * from (select resource_type, fhir_id, row_hash, extraction_timestamp, load_date,
      timestamp '2026-12-01 06:00:00' as scd_start_date, cast(null as timestamp) as scd_end_date,
      true as scd_is_current, 1 as scd_version
    from ({kept_sql(r)})
    qualify row_number() over (partition by fhir_id order by extraction_timestamp desc nulls last, row_hash desc, api_url_or_params desc) = 1)"""
    for r in RAW_VIEWS
)

STATUS_CENSUS = " union all ".join(
    f"""select '{r}' as resource_type, '{f}' as field, {f} as raw_value, lower(trim({f}, ' ')) as normalized_value,
      count(*) as row_count from ({bronze_sql(r)}) group by all"""
    for r, f in (("Patient", "gender"), ("Encounter", "status"), ("Observation", "status"), ("Condition", "clinical_status"))
)

FIELD_COMPLETENESS = " union all ".join(
    f"select '{r}' as resource_type, '{f}' as field, count(*) as rows, count({f}) as non_null from ({bronze_sql(r)})"
    for r in RAW_VIEWS for f in BRONZE_FIELDS[r]
)

_DATE_FIELDS = (("Patient", "birth_date", "date"), ("Encounter", "period_start", "instant"), ("Encounter", "period_end", "instant"),
                ("Observation", "effective_dt", "instant"), ("Condition", "onset_datetime", "instant"), ("Condition", "recorded_date", "date"))
UNPARSEABLE_DATES = " union all ".join(
    f"""select '{r}' as resource_type, '{f}' as field, count({f}) as non_null,
      count(*) filter (where {f} is not null and ({_leading_date(f) if kind == 'date' else _instant(f)}) is null) as unparsed,
      count(*) filter (where regexp_matches({f}, '^[0-9]{{4}}(-[0-9]{{2}})?$')) as partial
    from ({bronze_sql(r)})"""
    for r, f, kind in _DATE_FIELDS
)

SCD2_CHANGE_COUNTS = " union all ".join(
    f"""select * from (
      with v as ({versions_sql(r)}),
      days as (select distinct cast(load_date as date) as d from {RAW_VIEWS[r]})
      select '{r}' as resource_type, d as load_date,
        (select count(*) from v where scd_version = 1 and scd_start_date = d + interval 6 hour) as inserted,
        (select count(*) from v where scd_version > 1 and scd_start_date = d + interval 6 hour) as changed,
        (select count(*) from v where scd_start_date <= d + interval 6 hour) as total_rows
      from days)"""
    for r in RAW_VIEWS
)

BARE_RESOURCE_SCAN = """
select raw_json, timestamp '2026-12-01 06:00:00' as extraction_timestamp, 'file:bare/condition' as api_url_or_params,
  date '2026-12-01' as load_date,
  case when json_type(try_cast(raw_json as json), '$.resourceType') = 'VARCHAR'
       then json_extract_string(try_cast(raw_json as json), '$.resourceType') end as resource_type
from raw_condition where json_type(try_cast(raw_json as json)) = 'OBJECT'"""


PATIENT_TIMELINE = f"""
with events as (
  select patient_id, period_start as event_time, 'encounter' as event_type, fhir_id as event_id, type_display as event_name,
    case when period_end >= period_start then period_end else period_start end as until from {_current('Encounter')}
  union all select patient_id, effective_dt, 'observation', fhir_id, code_display, null from {_current('Observation')}
  union all select patient_id, onset_datetime, 'condition', fhir_id, code_display, null from {_current('Condition')}),
placed as (
  select *, row_number() over (partition by patient_id order by event_time nulls last, event_type, event_id) as position,
    max(until) over (partition by patient_id order by event_time nulls last, event_type, event_id
                     rows between unbounded preceding and 1 preceding) as latest
  from events where patient_id is not null)
select patient_id, position, event_time, event_type, event_id, event_name,
  case when event_type = 'encounter' and event_time is not null and latest is not null
       then greatest(0, (epoch_us(event_time) - epoch_us(latest)) / 86400e6) end as gap_days
from placed"""

_INPATIENTS = f"""(select *, upper(trim(class_code, ' ')) as encounter_class from {_current('Encounter')}
  where upper(trim(class_code, ' ')) in ('IMP', 'ACUTE', 'NONAC'))"""

INPATIENT_READMISSIONS = f"""
with stays as (select * from {_INPATIENTS} where patient_id is not null and period_start is not null),
discharges as (
  select date_trunc('month', period_end)::date as month, exists (
    select 1 from stays s where s.patient_id = d.patient_id and s.status in ('finished', 'in-progress')
      and s.period_start > d.period_end and s.period_start <= d.period_end + interval 720 hours) as again
  from stays d where status = 'finished' and period_end >= period_start)
select month, count(*) as discharges, count_if(again) as readmitted, count_if(again) / count(*) as rate
from discharges group by month"""

ENCOUNTER_LENGTH_OF_STAY = f"""
select encounter_class, date_trunc('month', period_start)::date as month, count(*) as stays,
  quantile_cont(hours, 0.5) as median_hours, quantile_cont(hours, 0.9) as p90_hours
from (select *, ({_HOURS})::double as hours from {_INPATIENTS} where status = 'finished')
where hours >= 0 group by all"""

INPATIENT_CENSUS = f"""
with stays as (
  select period_start as s, case when status = 'finished' then period_end end as e from {_INPATIENTS}
  where period_start is not null and (status = 'in-progress' or (status = 'finished' and period_end >= period_start))),
days as (select unnest(generate_series(timestamp '2026-06-01', timestamp '2026-11-30', interval 1 day)) as d),
moments as (select d, d as t from days union select d, s from days join stays on s >= d and s < d + interval 1 day),
present as (select d, t, count(s) as n from moments left join stays on s <= t and (e is null or e > t) group by all),
peaks as (select d, max(n) as peak from present group by d)
select d::date as day,
  (select count(*) from stays where s >= d and s < d + interval 1 day) as admissions,
  (select count(*) from stays where e >= d and e < d + interval 1 day) as discharges,
  (select count(*) from stays where s < d + interval 1 day and (e is null or e >= d + interval 1 day)) as present_at_end,
  peak
from peaks"""

CONDITION_TREND = f"""
with months as (select unnest(generate_series(timestamp '2026-06-01', timestamp '2026-11-01', interval 1 month)) as m)
select m::date as month, code_system, code_value, count(*) as active_cases, count(distinct patient_id) as patients
from months join ({silver_sql('Condition')}) on scd_start_date <= m + interval 1 month
  and (scd_end_date is null or scd_end_date > m + interval 1 month)
where clinical_status = 'active' group by all"""

CONDITION_ONSET_COHORTS = f"""
with firsts as (
  select patient_id, min(onset_datetime) as onset from {_current('Condition')}
  where clinical_status = 'active' and patient_id is not null and onset_datetime is not null group by 1)
select year(onset)::int as onset_year, count(distinct f.patient_id) as patients, count(e.fhir_id) as later_encounters
from firsts f left join {_current('Encounter')} e on e.patient_id = f.patient_id and e.period_start > onset
group by 1"""

OBSERVATION_VISITS = f"""
with o as {_current('Observation')}, e as (
  select * from {_current('Encounter')}
  where period_start <= period_end and coalesce(status not in ('planned', 'cancelled', 'entered-in-error'), true)),
inferred as (
  select o.fhir_id, last(e.fhir_id order by e.period_start, e.fhir_id) as visit
  from o join e on o.patient_id = e.patient_id and o.effective_dt between e.period_start and e.period_end
  where o.encounter_id is null group by o.fhir_id)
select fhir_id as observation_id, patient_id, effective_dt as obs_datetime, coalesce(encounter_id, visit) as visit_id,
  case when encounter_id is not null then 'stated' when visit is not null then 'inferred' else 'none' end as visit_source
from o left join inferred using (fhir_id)"""

LOADS_TO_REPEAT = """
with events as (select log_ts::date as day, *, upper(trim(status, ' ')) = 'ERROR' as error from run_log),
days as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from events),
loads as (
  select l as layer, r as resource from unnest(['raw', 'bronze', 'silver']) a(l), unnest(['Patient', 'Encounter', 'Observation', 'Condition']) b(r)
  union all select 'gold', unnest(['gold_patient_profile', 'gold_encounter_fact', 'gold_observation_fact', 'gold_condition_fact',
    'gold_patient_summary', 'gold_condition_prevalence'])),
last as (select day, layer, resource, max(log_ts) as t from events where error group by all)
select d.day, l.layer, l.resource, 'missing' as state, null as message from days d, loads l
where not exists (select 1 from events e where e.day = d.day and e.layer = l.layer and e.resource = l.resource)
union all
select day, layer, resource, 'failed', (select max(message) from events e where error and e.log_ts = t and e.layer = x.layer and e.resource = x.resource)
from last x join loads using (layer, resource)
where not exists (select 1 from events e where not error and e.day = x.day and e.log_ts > t and e.layer = x.layer and e.resource = x.resource)"""

RESEARCH_EXTRACT = f"""
with facts as (
  select 'encounter' as fact, 'Encounter/' || encounter_id as fact_id, encounter_id, patient_id, encounter_start as t,
    encounter_status as status, encounter_class as code, duration_hours as value, null as unit from ({ENCOUNTER_FACT})
  union all select 'observation', 'Observation/' || observation_id, encounter_id, patient_id, obs_datetime, obs_status, obs_code,
    numeric_value, unit from ({OBSERVATION_FACT})
  union all select 'condition', 'Condition/' || condition_id, encounter_id, patient_id, onset_datetime, clinical_status, condition_code,
    null, null from ({CONDITION_FACT}))
select sha256('study-1/Patient/' || patient_id) as patient_key, sha256('study-1/' || fact_id) as fact_key,
  sha256('study-1/Encounter/' || encounter_id) as encounter_key, fact,
  t - to_days((1 + ('0x' || substr(sha256('study-1/shift/' || patient_id), 1, 8))::bigint % 365)::int) as event_time,
  case when t is not null and date_of_birth is not null
       then least(90, floor((t::date - date_of_birth) / 365.25))::bigint end as age_years,
  p.gender, status, code, value, unit
from facts join ({PATIENT_PROFILE}) p using (patient_id)"""

ORACLES: dict[str, str] = {
    "ingest_counts": INGEST_COUNTS,
    "stream_ingest_counts": INGEST_COUNTS,
    "member_census": MEMBER_CENSUS,
    "same_day_duplicates": SAME_DAY_DUPLICATES,
    "late_arrivals": LATE_ARRIVALS,
    "updated_window": UPDATED_WINDOW,
    "malformed_resources": MALFORMED_RESOURCES,
    "recent_log_events": RECENT_LOG_EVENTS,
    "log_alert_windows": LOG_ALERT_WINDOWS,
    "bronze_patient": bronze_sql("Patient"),
    "bronze_encounter": bronze_sql("Encounter"),
    "bronze_observation": bronze_sql("Observation"),
    "bronze_condition": bronze_sql("Condition"),
    "stream_bronze_observation": bronze_sql("Observation"),
    "silver_patient": silver_sql("Patient"),
    "silver_encounter": silver_sql("Encounter"),
    "silver_observation": silver_sql("Observation"),
    "silver_condition": silver_sql("Condition"),
    "stream_silver_condition": silver_sql("Condition"),
    "gold_condition_fact": CONDITION_FACT,
    "gold_condition_prevalence": CONDITION_PREVALENCE,
    "stream_condition_prevalence": CONDITION_PREVALENCE,
    "version_census": _version_census(),
    "gold_patient_profile": PATIENT_PROFILE,
    "gold_encounter_fact": ENCOUNTER_FACT,
    "gold_observation_fact": OBSERVATION_FACT,
    "gold_patient_summary": PATIENT_SUMMARY,
    "top_conditions": TOP_CONDITIONS,
    "gender_distribution": GENDER_DISTRIBUTION,
    "encounter_duration_stats": ENCOUNTER_DURATION_STATS,
    "observation_value_stats": OBSERVATION_VALUE_STATS,
    "encounter_monthly_volume": ENCOUNTER_MONTHLY_VOLUME,
    "negative_duration_encounters": NEGATIVE_DURATION_ENCOUNTERS,
    "orphan_encounters": ORPHAN_ENCOUNTERS,
    "code_display_variants": CODE_DISPLAY_VARIANTS,
    "latest_observation_per_patient_code": LATEST_OBSERVATION,
    "observations_per_encounter": OBSERVATIONS_PER_ENCOUNTER,
    "condition_cooccurrence": CONDITION_COOCCURRENCE,
    "history_as_of": HISTORY_AS_OF,
    "refetch_stats": REFETCH_STATS,
    "history_backfill": HISTORY_BACKFILL,
    "status_census": STATUS_CENSUS,
    "field_completeness": FIELD_COMPLETENESS,
    "unparseable_dates": UNPARSEABLE_DATES,
    "scd2_change_counts": SCD2_CHANGE_COUNTS,
    "bare_resource_scan": BARE_RESOURCE_SCAN,
    "patient_timeline": PATIENT_TIMELINE,
    "inpatient_readmissions": INPATIENT_READMISSIONS,
    "encounter_length_of_stay": ENCOUNTER_LENGTH_OF_STAY,
    "inpatient_census": INPATIENT_CENSUS,
    "condition_trend": CONDITION_TREND,
    "condition_onset_cohorts": CONDITION_ONSET_COHORTS,
    "observation_visits": OBSERVATION_VISITS,
    "loads_to_repeat": LOADS_TO_REPEAT,
    "research_extract": RESEARCH_EXTRACT,
}
