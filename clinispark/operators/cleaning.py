"""Cleaning rules and the four clinical cleaners.

Each rule is a small ``DataFrame -> DataFrame`` function taking column names
and bounds as arguments; the cleaners are presets chaining them with
``DataFrame.transform``.  Exact duplicates are removed on the raw selected
values *before* white space is stripped, so rows that differ only in white
space both survive.  Every cleaner keeps the ``_ord`` source-order column
when its input has one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinispark.functions import normalize_id, parse_number, parse_timestamp, strip_text
from clinispark.schemas import ORD

RAW_PATIENT_COLUMNS = ["subject_id", "gender", "anchor_age", "dod"]
RAW_ADMISSION_COLUMNS = ["subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
                         "admission_type", "admission_location", "discharge_location",
                         "hospital_expire_flag"]
RAW_LAB_COLUMNS = ["subject_id", "hadm_id", "itemid", "charttime", "value", "valuenum",
                   "valueuom", "ref_range_lower", "ref_range_upper", "flag"]
RAW_PRESCRIPTION_COLUMNS = ["subject_id", "hadm_id", "starttime", "stoptime", "drug",
                            "drug_type", "dose_val_rx", "dose_unit_rx", "route",
                            "doses_per_24_hrs"]
LAB_KEYS = ["patient_id", "admission_id", "lab_item_id"]


def _id(df: DataFrame, name: str) -> Column:
    """An id column as a long: integral columns pass through, text is normalised."""
    dtype = df.schema[name].dataType.typeName()
    if dtype in ("long", "integer", "short", "byte"):
        return F.col(name).cast("long")
    return normalize_id(name)


def _num(df: DataFrame, name: str) -> Column:
    """A numeric column as a double: numeric columns pass through, text is parsed."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_number(name).alias(name)
    return F.col(name).cast("double").alias(name)


# --------------------------------------------------------------------------- rules
def drop_exact_duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep one row per distinct value of ``cols``: the first in source order.

    A grouped ``min(_ord)`` rather than ``dropDuplicates`` makes "first"
    deterministic; the aggregation combines map-side before its shuffle.
    """
    if ORD not in df.columns:
        return df.select(*cols).dropDuplicates(cols)
    return df.groupBy(*cols).agg(F.min(ORD).alias(ORD))


def strip_all_text(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from every text column."""
    return df.select(*[strip_text(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in df.schema.fields])


def require_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def keep_present(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose raw value in ``col`` is present (not null)."""
    return df.where(F.col(col).isNotNull())


def is_ordered(start: str, end: str) -> Column:
    """No end, or a start that is not after the end."""
    return F.col(end).isNull() | (F.col(start).isNotNull() & (F.col(end) >= F.col(start)))


def keep_ordered_interval(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows with no end, or with a start that is not after the end.

    A row with an end but no start is dropped; with neither it is kept.
    """
    return df.where(is_ordered(start, end))


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is greater than zero (null is dropped)."""
    return df.where(F.col(col) > 0)


def keep_in_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi`` (inclusive); null is dropped."""
    return df.where(F.col(col).between(lo, hi))


def keep_in_domain(df: DataFrame, col: str, values) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(*values))


def default_flag(col) -> Column:
    """A 0/1 flag with null read as 0, cast to int and not clamped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("long"), F.lit(0)).cast("int")


def keep_with_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Keep child rows whose ``key`` occurs in ``parent`` (semi join, so no multiplication)."""
    return child.join(parent.select(key), key, "left_semi")


# --------------------------------------------------------------------------- types
#: A column of this name passes through typing unchanged, for callers that need the raw row beside the typed one.
RAW_ROW = "_raw"


def _carried(df: DataFrame) -> list[str]:
    return [c for c in (ORD, RAW_ROW) if c in df.columns]


def typed_patients(raw: DataFrame) -> DataFrame:
    """Raw patient rows with clean names and types; no row is dropped."""
    df = strip_all_text(raw)
    return df.select(
        _id(df, "subject_id").alias("patient_id"),
        F.upper("gender").alias("gender"),
        _id(df, "anchor_age").cast("int").alias("age"),
        parse_timestamp("dod").alias("death_date"),
        *_carried(df))


def typed_admissions(raw: DataFrame) -> DataFrame:
    """Raw admission rows with clean names and types; no row is dropped."""
    df = strip_all_text(raw)
    return df.select(
        _id(df, "subject_id").alias("patient_id"),
        _id(df, "hadm_id").alias("admission_id"),
        parse_timestamp("admittime").alias("admit_time"),
        parse_timestamp("dischtime").alias("discharge_time"),
        parse_timestamp("deathtime").alias("death_time"),
        "admission_type", "admission_location", "discharge_location",
        default_flag(_id(df, "hospital_expire_flag")).alias("hospital_expired"),
        *_carried(df))


def typed_labs(raw: DataFrame) -> DataFrame:
    """Raw lab rows with clean names and types, and ``labevent_id`` if there; no row is dropped."""
    df = strip_all_text(raw)
    return df.select(
        _id(df, "subject_id").alias("patient_id"),
        _id(df, "hadm_id").alias("admission_id"),
        _id(df, "itemid").alias("lab_item_id"),
        parse_timestamp("charttime").alias("observation_time"),
        "value", parse_number("valuenum").alias("valuenum"),
        F.lower("valueuom").alias("unit"),
        _num(df, "ref_range_lower"), _num(df, "ref_range_upper"), "flag",
        *(c for c in ("labevent_id",) if c in df.columns), *_carried(df))


def typed_prescriptions(raw: DataFrame) -> DataFrame:
    """Raw order rows with clean names and types; no row is dropped."""
    df = strip_all_text(raw)
    return df.select(
        _id(df, "subject_id").alias("patient_id"),
        _id(df, "hadm_id").alias("admission_id"),
        parse_timestamp("starttime").alias("med_start_time"),
        parse_timestamp("stoptime").alias("med_stop_time"),
        "drug_type", "drug",
        parse_number("dose_val_rx").alias("dose_value"),
        F.lower("dose_unit_rx").alias("dose_unit"),
        _num(df, "doses_per_24_hrs"),
        F.lower("route").alias("route"),
        *_carried(df))


# --------------------------------------------------------------------------- cleaners
def clean_patients(raw: DataFrame) -> DataFrame:
    """Raw patients to typed patients aged 0..120 with gender M or F.

    A null patient_id is kept; a patient_id may repeat.
    """
    df = typed_patients(drop_exact_duplicates(raw, RAW_PATIENT_COLUMNS))
    df = keep_in_range(df, "age", 0, 120)
    return keep_in_domain(df, "gender", ["M", "F"])


def clean_admissions_unlinked(raw: DataFrame) -> DataFrame:
    """Raw admissions to typed stays, before the check against clean patients."""
    df = typed_admissions(drop_exact_duplicates(raw, RAW_ADMISSION_COLUMNS))
    df = require_fields(df, ["patient_id", "admission_id", "admit_time"])
    return keep_ordered_interval(df, "admit_time", "discharge_time")


def clean_admissions(raw: DataFrame, patients: DataFrame) -> DataFrame:
    """Typed stays of patients that survive patient cleaning."""
    return keep_with_parent(clean_admissions_unlinked(raw), patients, "patient_id")


def clean_labs_unlinked(raw: DataFrame) -> DataFrame:
    """Raw lab events to typed results, before the check against clean admissions.

    The raw valuenum must be present; junk numbers survive as null.
    """
    df = typed_labs(drop_exact_duplicates(keep_present(raw, "valuenum"), RAW_LAB_COLUMNS))
    return require_fields(df, LAB_KEYS)


def lab_filings(raw: DataFrame, admissions: DataFrame) -> DataFrame:
    """Lab rows as :func:`clean_labs` types and filters them, with ``labevent_id`` and all duplicates."""
    return keep_with_parent(require_fields(typed_labs(keep_present(raw, "valuenum")), LAB_KEYS), admissions, "admission_id")


def clean_labs(raw: DataFrame, admissions: DataFrame) -> DataFrame:
    """Typed lab results of admissions that survive cleaning (patient_id is not compared)."""
    return keep_with_parent(clean_labs_unlinked(raw), admissions, "admission_id")


def clean_prescriptions_unlinked(raw: DataFrame) -> DataFrame:
    """Raw orders to typed, positively dosed orders, before the check against admissions."""
    df = drop_exact_duplicates(keep_present(raw, "dose_val_rx"), RAW_PRESCRIPTION_COLUMNS)
    df = typed_prescriptions(df)
    df = require_fields(df, ["patient_id", "admission_id", "drug"]).where(F.col("drug") != "")
    df = keep_positive(df, "dose_value")
    return keep_ordered_interval(df, "med_start_time", "med_stop_time")


def clean_prescriptions(raw: DataFrame, admissions: DataFrame) -> DataFrame:
    """Typed, positively dosed orders of admissions that survive cleaning."""
    return keep_with_parent(clean_prescriptions_unlinked(raw), admissions, "admission_id")


CLEAN_COLUMNS = {
    "patients": ["patient_id", "gender", "age", "death_date"],
    "admissions": ["patient_id", "admission_id", "admit_time", "discharge_time", "death_time",
                   "admission_type", "admission_location", "discharge_location",
                   "hospital_expired"],
    "labs": ["patient_id", "admission_id", "lab_item_id", "observation_time", "value", "valuenum",
             "unit", "ref_range_lower", "ref_range_upper", "flag"],
    "prescriptions": ["patient_id", "admission_id", "med_start_time", "med_stop_time",
                      "drug_type", "drug", "dose_value", "dose_unit", "doses_per_24_hrs", "route"],
}


def public(df: DataFrame, table: str) -> DataFrame:
    """Project a clean table onto its published columns (drops ``_ord``)."""
    return df.select(*CLEAN_COLUMNS[table])
