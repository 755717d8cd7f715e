"""Declared schemas: raw extracts, clean tables and the encounter document.

Schemas are declared once and never inferred.  The document types are
superset structs: one struct type per node kind whose field order is the
key order of the serialised document, so that every member of an array has
the same Spark type and ``to_json`` (which drops null fields) writes each
node kind with exactly its own keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
TS_NTZ = TimestampNTZType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --------------------------------------------------------------------------- raw extracts
RAW_SCHEMAS: dict[str, StructType] = {
    "hosp_patients": _struct(
        ("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
        ("anchor_year_group", S), ("dod", S)),
    "hosp_admissions": _struct(
        ("subject_id", L), ("hadm_id", L), ("admittime", S), ("dischtime", S), ("deathtime", S),
        ("admission_type", S), ("admit_provider_id", S), ("admission_location", S),
        ("discharge_location", S), ("insurance", S), ("language", S), ("marital_status", S),
        ("race", S), ("edregtime", S), ("hospital_expire_flag", I)),
    "hosp_labevents": _struct(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", S), ("specimen_id", L), ("itemid", L),
        ("order_provider", S), ("charttime", S), ("storetime", TS_NTZ), ("value", S), ("valuenum", S),
        ("valueuom", S), ("ref_range_lower", D), ("ref_range_upper", D), ("flag", S),
        ("priority", S), ("comments", S)),
    "hosp_prescriptions": _struct(
        ("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("poe_id", S), ("starttime", S),
        ("stoptime", S), ("drug_type", S), ("drug", S), ("formulary_drug_cd", S),
        ("prod_strength", S), ("form_rx", S), ("dose_val_rx", S), ("dose_unit_rx", S),
        ("form_val_disp", S), ("doses_per_24_hrs", D), ("route", S)),
    "ehr_registry": _struct(("patient_id", L), ("ehr_id", S), ("created_at", TS_NTZ)),
    "ehr_compositions": _struct(
        ("composition_id", S), ("ehr_id", S), ("template_id", S), ("admission_id", S),
        ("committed_at", TS_NTZ), ("composition", S)),
    "aql_result_sets": _struct(
        ("response_id", L), ("query_name", S), ("fetched_at", TS_NTZ), ("body", S)),
    "template_constraints": _struct(
        ("constraint_id", L), ("template_id", S), ("archetype_id", S), ("parent_node", S),
        ("node_id", S), ("node_name", S), ("rm_type", S), ("occ_min", I), ("occ_max", I),
        ("code", S)),
}

# --------------------------------------------------------------------------- clean tables
CLEAN_PATIENTS = _struct(("patient_id", L), ("gender", S), ("age", I), ("death_date", TS_NTZ))
CLEAN_ADMISSIONS = _struct(
    ("patient_id", L), ("admission_id", L), ("admit_time", TS_NTZ), ("discharge_time", TS_NTZ),
    ("death_time", TS_NTZ), ("admission_type", S), ("admission_location", S),
    ("discharge_location", S), ("hospital_expired", I))
CLEAN_LABS = _struct(
    ("patient_id", L), ("admission_id", L), ("lab_item_id", L), ("observation_time", TS_NTZ),
    ("value", S), ("valuenum", D), ("unit", S), ("ref_range_lower", D), ("ref_range_upper", D),
    ("flag", S))
CLEAN_PRESCRIPTIONS = _struct(
    ("patient_id", L), ("admission_id", L), ("med_start_time", TS_NTZ), ("med_stop_time", TS_NTZ),
    ("drug_type", S), ("drug", S), ("dose_value", D), ("dose_unit", S), ("doses_per_24_hrs", D),
    ("route", S))

CLEAN_SCHEMAS = {
    "patients": CLEAN_PATIENTS,
    "admissions": CLEAN_ADMISSIONS,
    "labs": CLEAN_LABS,
    "prescriptions": CLEAN_PRESCRIPTIONS,
}

#: Name of the source-order column every scan adds (file rank, then row position).
ORD = "_ord"

# --------------------------------------------------------------------------- document node kinds
TEXT = _struct(("_type", S), ("value", S))
CODE = _struct(("_type", S), ("terminology_id", TEXT), ("code_string", S))
CODED = _struct(("_type", S), ("value", S), ("defining_code", CODE))
DETAILS = _struct(("archetype_id", _struct(("value", S))), ("template_id", _struct(("value", S))),
                  ("rm_version", S))
DV = _struct(("_type", S), ("value", S), ("id", S))
LEAF = _struct(("_type", S), ("name", TEXT), ("value", DV), ("archetype_node_id", S))
ITEM = _struct(("_type", S), ("name", TEXT), ("value", DV), ("items", ArrayType(LEAF)),
               ("archetype_node_id", S))
TREE = _struct(("_type", S), ("name", TEXT), ("archetype_node_id", S), ("items", ArrayType(ITEM)))
EVENT = _struct(("_type", S), ("name", TEXT), ("time", TEXT), ("data", TREE), ("width", TEXT),
                ("math_function", CODED), ("archetype_node_id", S))
PARSABLE = _struct(("_type", S), ("value", S), ("formalism", S))
ACTIVITY = _struct(("_type", S), ("name", TEXT), ("description", TREE), ("timing", PARSABLE),
                   ("action_archetype_id", S), ("archetype_node_id", S))
PARTY = _struct(("_type", S))
ENTRY_DATA = _struct(("_type", S), ("name", TEXT), ("origin", TEXT), ("archetype_node_id", S),
                     ("items", ArrayType(ITEM)), ("events", ArrayType(EVENT)))
ENTRY = _struct(("_type", S), ("name", TEXT), ("archetype_details", DETAILS), ("language", CODE),
                ("encoding", CODE), ("subject", PARTY), ("provider", PARTY), ("data", ENTRY_DATA),
                ("narrative", TEXT), ("activities", ArrayType(ACTIVITY)), ("archetype_node_id", S))
COMPOSER = _struct(("_type", S), ("name", S))
CONTEXT = _struct(("_type", S), ("start_time", TEXT), ("end_time", TEXT), ("setting", CODED))
DOCUMENT = _struct(("_type", S), ("name", TEXT), ("archetype_details", DETAILS), ("language", CODE),
                   ("territory", CODE), ("category", CODED), ("composer", COMPOSER),
                   ("context", CONTEXT), ("archetype_node_id", S), ("content", ArrayType(ENTRY)))

# Narrow read schema for document summaries: parsing only these fields keeps
# the JSON reader from materialising the whole tree of every document.
_COUNTABLE = ArrayType(_struct(("_type", S)))
DOCUMENT_SUMMARY = _struct(
    ("context", _struct(("start_time", _struct(("value", S))), ("end_time", _struct(("value", S))))),
    ("content", ArrayType(_struct(
        ("archetype_node_id", S),
        ("data", _struct(("events", _COUNTABLE))),
        ("activities", _COUNTABLE)))),
)

#: Archetype ids of the three entries an encounter document holds.
EPISODE_ARCHETYPE = "openEHR-EHR-ADMIN_ENTRY.episode_institution.v0"
LAB_ARCHETYPE = "openEHR-EHR-OBSERVATION.laboratory_test_result.v1"
MEDICATION_ARCHETYPE = "openEHR-EHR-INSTRUCTION.medication_order.v3"
ENCOUNTER_ARCHETYPE = "openEHR-EHR-COMPOSITION.encounter.v1"
ENCOUNTER_TEMPLATE = "Inpatient_Encounter"


def prune(schema: StructType, paths: list[str]) -> StructType:
    """The part of ``schema`` reached by dotted ``paths`` (arrays are stepped through).

    Parsing JSON with a pruned schema lets the reader skip every other field.
    """
    def keep(dtype, rest: list[list[str]]):
        if isinstance(dtype, ArrayType):
            return ArrayType(keep(dtype.elementType, rest), dtype.containsNull)
        if not isinstance(dtype, StructType) or any(not r for r in rest):
            return dtype
        fields = []
        for f in dtype.fields:
            sub = [r[1:] for r in rest if r[0] == f.name]
            if sub:
                fields.append(StructField(f.name, keep(f.dataType, sub), True))
        return StructType(fields)
    return keep(schema, [p.split(".") for p in paths])
