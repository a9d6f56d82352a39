"""Field specifications of the four resource types and the operators that read them.

One spec per resource type names the JSON paths that become bronze columns and
the rules that cleanse them for silver. Parsing reads every path of a payload
with a single `from_json` against a narrow schema (string leaves, so a value of
an unexpected shape becomes NULL while its siblings survive), instead of one
JSON scan per field.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import clinical as C
from carelake.functions.json import first, is_json_object, numbers_marked, numbers_restored

RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")

# Columns every bronze table ends with, after its extracted fields.
PROVENANCE_COLUMNS = ["raw_json", "extraction_timestamp", "api_url_or_params", "load_date", "resource_type", "row_hash"]
# Columns every silver table ends with.
HISTORY_COLUMNS = ["scd_start_date", "scd_end_date", "scd_is_current", "scd_version"]

_CODING = "struct<coding: array<struct<system: string, code: string, display: string>>>"
_REF = "struct<reference: string>"

# Fields that are typed by their JSON value; all others are text.
_TYPED_FIELDS = ("active", "value_quantity")
# What a number, or an object or array with one, may look like after it lost its spelling as a double.
_RESPELT = r"^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|0|\"?-?Infinity\"?|[\[{](?s:.*)([0-9][.E][0-9]|Infinity|\b0\b)(?s:.*))$"


@dataclass(frozen=True)
class ResourceSpec:
    """How one resource type is parsed into bronze and cleansed into silver."""

    name: str
    # from_json schema: only the members that are extracted
    schema: str
    # bronze column -> expression over the parsed struct `p`
    fields: dict[str, Callable[[Column], Column]]
    # silver column -> cleansing expression over the bronze columns (built on demand); new columns are appended
    cleansing: dict[str, Callable[[], Column]] = field(default_factory=dict)
    # bronze columns whose text is parsed into a date or time by cleansing: field -> kind
    date_fields: dict[str, str] = field(default_factory=dict)
    # bronze column whose stored text is normalised by cleansing (status or gender)
    status_field: str | None = None

    @property
    def key(self) -> str:
        return self.name.lower()

    @property
    def bronze_columns(self) -> list[str]:
        return ["fhir_id", *self.fields] + PROVENANCE_COLUMNS

    @property
    def extracted_fields(self) -> list[str]:
        return list(self.fields)

    @property
    def silver_columns(self) -> list[str]:
        added = [c for c in self.cleansing if c not in self.bronze_columns]
        return self.bronze_columns + added + HISTORY_COLUMNS


def _finite(number):
    """The number, or NULL for NaN and infinities, which only text can give."""
    return F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)


def _coding(p: Column, member: str, leaf: str) -> Column:
    return first(p[member]["coding"])[leaf]


PATIENT = ResourceSpec(
    name="Patient",
    schema=(
        "resourceType string, id string, gender string, birthDate string, active boolean, "
        "name array<struct<family: string, given: string>>, "
        "communication array<struct<language: struct<coding: array<struct<code: string>>>>>"
    ),
    fields={
        "gender": lambda p: p["gender"],
        "birth_date": lambda p: p["birthDate"],
        "active": lambda p: p["active"],
        "family_name": lambda p: first(p["name"])["family"],
        "given_names": lambda p: first(p["name"])["given"],
        "language": lambda p: first(first(p["communication"])["language"]["coding"])["code"],
    },
    cleansing={
        "gender": lambda: C.normalize_code("gender"),
        "birth_date": lambda: C.parse_leading_date("birth_date"),
        "active": lambda: F.coalesce(F.col("active"), F.lit(True)),
        "family_name": lambda: C.normalize_name("family_name"),
    },
    date_fields={"birth_date": "date"},
    status_field="gender",
)

ENCOUNTER = ResourceSpec(
    name="Encounter",
    schema=(
        f"resourceType string, id string, status string, class struct<code: string>, subject {_REF}, "
        "period struct<start: string, end: string>, type array<struct<coding: array<struct<display: string>>>>"
    ),
    fields={
        "status": lambda p: p["status"],
        "class_code": lambda p: p["class"]["code"],
        "patient_ref": lambda p: p["subject"]["reference"],
        "period_start": lambda p: p["period"]["start"],
        "period_end": lambda p: p["period"]["end"],
        "type_display": lambda p: first(first(p["type"])["coding"])["display"],
    },
    cleansing={
        "status": lambda: C.normalize_code("status"),
        "period_start": lambda: C.parse_instant("period_start"),
        "period_end": lambda: C.parse_instant("period_end"),
        "patient_id": lambda: C.reference_id("patient_ref", "Patient"),
    },
    date_fields={"period_start": "instant", "period_end": "instant"},
    status_field="status",
)

OBSERVATION = ResourceSpec(
    name="Observation",
    schema=(
        f"resourceType string, id string, status string, code {_CODING}, subject {_REF}, encounter {_REF}, "
        "effectiveDateTime string, valueQuantity struct<value: double, unit: string>, valueString string"
    ),
    fields={
        "status": lambda p: p["status"],
        "code_system": lambda p: _coding(p, "code", "system"),
        "code_value": lambda p: _coding(p, "code", "code"),
        "code_display": lambda p: _coding(p, "code", "display"),
        "patient_ref": lambda p: p["subject"]["reference"],
        "encounter_ref": lambda p: p["encounter"]["reference"],
        "effective_dt": lambda p: p["effectiveDateTime"],
        "value_quantity": lambda p: _finite(p["valueQuantity"]["value"]),
        "value_unit": lambda p: p["valueQuantity"]["unit"],
        "value_string": lambda p: p["valueString"],
    },
    cleansing={
        "status": lambda: C.normalize_code("status"),
        "effective_dt": lambda: C.parse_instant("effective_dt"),
        "patient_id": lambda: C.reference_id("patient_ref", "Patient"),
        "encounter_id": lambda: C.reference_id("encounter_ref", "Encounter"),
    },
    date_fields={"effective_dt": "instant"},
    status_field="status",
)

CONDITION = ResourceSpec(
    name="Condition",
    schema=(
        f"resourceType string, id string, clinicalStatus {_CODING}, verificationStatus {_CODING}, "
        f"code {_CODING}, subject {_REF}, encounter {_REF}, onsetDateTime string, recordedDate string"
    ),
    fields={
        "clinical_status": lambda p: _coding(p, "clinicalStatus", "code"),
        "verification_status": lambda p: _coding(p, "verificationStatus", "code"),
        "code_system": lambda p: _coding(p, "code", "system"),
        "code_value": lambda p: _coding(p, "code", "code"),
        "code_display": lambda p: _coding(p, "code", "display"),
        "patient_ref": lambda p: p["subject"]["reference"],
        "encounter_ref": lambda p: p["encounter"]["reference"],
        "onset_datetime": lambda p: p["onsetDateTime"],
        "recorded_date": lambda p: p["recordedDate"],
    },
    cleansing={
        "clinical_status": lambda: C.normalize_code("clinical_status"),
        "onset_datetime": lambda: C.parse_instant("onset_datetime"),
        "recorded_date": lambda: C.parse_leading_date("recorded_date"),
        "patient_id": lambda: C.reference_id("patient_ref", "Patient"),
        "encounter_id": lambda: C.reference_id("encounter_ref", "Encounter"),
    },
    date_fields={"onset_datetime": "instant", "recorded_date": "date"},
    status_field="clinical_status",
)

SPECS: dict[str, ResourceSpec] = {s.name: s for s in (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)}


def spec_for(resource: str) -> ResourceSpec:
    """The spec of a resource type, by name in any case ('patient' or 'Patient')."""
    for name, spec in SPECS.items():
        if name.lower() == resource.lower():
            return spec
    raise KeyError(f"unknown resource type {resource!r}; expected one of {', '.join(SPECS)}")


# --- envelope checks -------------------------------------------------------------------------

DROP_REASONS = ("malformed_json", "wrong_type", "missing_id")


def classify_envelopes(raw: DataFrame, expected_type: str | None = None) -> DataFrame:
    """Adds `_declared_type`, `_id` and `drop_reason` (NULL for rows that parsing keeps).

    A row is dropped with the first reason that applies: the payload is not a JSON
    object; it declares a resourceType other than the expected one (the envelope's
    resource_type unless ``expected_type`` is given); or its id is absent or null.
    """
    head = F.from_json("raw_json", "resourceType string, id string")
    expected = F.lit(expected_type) if expected_type else F.col("resource_type")
    return (
        raw.withColumn("_head", head)
        .withColumn("_declared_type", F.col("_head.resourceType"))
        .withColumn("_id", F.col("_head.id"))
        .withColumn(
            "drop_reason",
            F.when(~is_json_object("raw_json"), F.lit("malformed_json"))
            .when(F.col("_declared_type").isNotNull() & (F.col("_declared_type") != expected), F.lit("wrong_type"))
            .when(F.col("_id").isNull(), F.lit("missing_id")),
        )
        .drop("_head")
    )


def concerns_patient(expected_type: Column, patient: str) -> Column:
    """Whether a raw row is about a patient: their own record, one whose subject they are, or a broken payload with their id.

    Payloads that parsing keeps count by what they refer to, all others by their text.
    """
    head = F.from_json("raw_json", f"resourceType string, id string, subject {_REF}")
    kept = is_json_object("raw_json") & head["id"].isNotNull() & F.coalesce(head["resourceType"] == expected_type, F.lit(True))
    own = (expected_type == "Patient") & (head["id"] == patient)
    about = F.coalesce(C.reference_id(head["subject"]["reference"], "Patient") == patient, F.lit(False))
    concerns = F.when(kept, own | about).otherwise(F.col("raw_json").contains(patient))
    # The id stands in the text as it is or, rarely, with escaped characters. No other payload needs to be parsed.
    possible = F.col("raw_json").contains(patient) | F.col("raw_json").contains("\\")
    return F.coalesce(F.when(possible, concerns), F.lit(False))


def typed_provenance(df: DataFrame) -> DataFrame:
    """Types the envelope's extraction time (UTC) and load day, and adds the content hash."""
    return df.withColumns(
        {
            "extraction_timestamp": F.col("extraction_timestamp").try_cast("timestamp"),
            "load_date": F.col("load_date").try_cast("date"),
            "row_hash": C.content_hash("raw_json"),
        }
    )


def parse_resources(raw: DataFrame, resource: str) -> DataFrame:
    """Raw envelopes of one type -> bronze rows (one per kept envelope row, repeats kept).

    Kept rows are JSON objects with a non-null id whose resourceType is absent or
    equals the type. Extracted values are text as stored (no trimming; numbers as they are spelt), except
    `active` (JSON boolean) and `value_quantity` (JSON number), which are NULL
    when the JSON value has another type.
    """
    spec = spec_for(resource)
    head = F.array(F.from_json("raw_json", "resourceType string, id string"))
    fitting = F.filter(head, lambda h: h["id"].isNotNull() & (h["resourceType"].isNull() | (h["resourceType"] == spec.name)))
    # A generator reads the head once; a filter would read it again for each condition.
    kept = raw.select("*", F.inline(F.when(is_json_object("raw_json"), fitting)).alias("_declared_type", "fhir_id"))
    envelope = ["raw_json", "extraction_timestamp", "api_url_or_params", "load_date"]
    typed = typed_provenance(kept.select("fhir_id", *envelope, F.coalesce(F.col("resource_type"), F.lit(spec.name)).alias("resource_type")))
    return with_payload_columns(typed, resource).select(*spec.bronze_columns)


def without_payload_columns(bronze: DataFrame) -> DataFrame:
    """Bronze rows without what `with_payload_columns` reads from the payload again: less to move and to sort."""
    return bronze.select("fhir_id", *[c for c in PROVENANCE_COLUMNS if c != "row_hash"])


def with_payload_columns(rows: DataFrame, resource: str) -> DataFrame:
    """Adds the extracted fields of a type and the content hash to rows whose `raw_json` parsing keeps."""
    spec = spec_for(resource)
    p, spelt = F.col("_p"), F.col("_spelt")
    texts = [name for name in spec.fields if name not in _TYPED_FIELDS]
    # Few payloads have such numbers in text fields, and only those are read again.
    respelt = F.exists(F.array(*[spec.fields[name](p) for name in texts]), lambda text: text.rlike(_RESPELT))
    parsed = rows.withColumn("_p", F.from_json("raw_json", spec.schema)).withColumn(
        "_spelt", F.when(respelt, F.from_json(numbers_marked(F.col("raw_json")), spec.schema))
    )
    extracted = {"row_hash": C.content_hash("raw_json")}
    for name, fn in spec.fields.items():
        extracted[name] = F.when(spelt.isNull(), fn(p)).otherwise(numbers_restored(fn(spelt))) if name in texts else fn(p)
    return parsed.withColumns(extracted).drop("_p", "_spelt")


def cleanse(bronze: DataFrame, resource: str) -> DataFrame:
    """Bronze rows -> cleansed silver columns (without history columns), in the silver order."""
    spec = spec_for(resource)
    data_columns = [c for c in spec.silver_columns if c not in HISTORY_COLUMNS]
    extra = [c for c in bronze.columns if c not in data_columns]
    return bronze.withColumns({name: build() for name, build in spec.cleansing.items()}).select(*data_columns, *extra)
