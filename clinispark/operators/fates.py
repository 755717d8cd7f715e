"""The fate of every raw row: why cleaning sets it aside, or that it may be loaded.

Raw rows are only marked, never dropped, so the fates of a table add up to its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.operators import cleaning as C
from clinispark.schemas import ORD

#: Fates of rows that stay in the clean tables; all others are reasons for setting a row aside.
KEPT = ["already_stored", "loaded"]


@dataclass(frozen=True)
class Rules:
    """What makes a raw row of one table unfit; conditions are on the typed columns."""

    typed: Callable[[DataFrame], DataFrame]
    compared: list[str]
    required: list[str]
    good_value: Callable[[], Column]
    value: str | None = None
    interval: tuple[str, str] | None = None
    parent: str | None = None
    key: str | None = None


RULES = {
    "patients": Rules(C.typed_patients, C.RAW_PATIENT_COLUMNS, ["patient_id"],
                      lambda: F.col("age").between(0, 120) & F.col("gender").isin("M", "F"), key="patient_id"),
    "admissions": Rules(C.typed_admissions, C.RAW_ADMISSION_COLUMNS, ["patient_id", "admission_id", "admit_time"],
                        lambda: F.lit(True), interval=("admit_time", "discharge_time"), parent="patient_id",
                        key="admission_id"),
    "labs": Rules(C.typed_labs, C.RAW_LAB_COLUMNS, C.LAB_KEYS, lambda: F.col("valuenum").isNotNull(), value="valuenum",
                  parent="admission_id"),
    "prescriptions": Rules(C.typed_prescriptions, C.RAW_PRESCRIPTION_COLUMNS, ["patient_id", "admission_id", "drug"],
                           lambda: F.col("dose_value") > 0, value="dose_val_rx",
                           interval=("med_start_time", "med_stop_time"), parent="admission_id"),
}


def with_fates(raw: DataFrame, rules: Rules, parents: DataFrame | None, stored: DataFrame) -> DataFrame:
    """Every raw row (as ``_raw``) with its typed columns and the first ``fate`` that applies.

    ``raw`` has its source order; ``parents`` holds the ids that its parent
    column may have, ``stored`` the admission ids that are stored already.
    Everything is decided on the typed columns of first rows alone, and only the
    fate is joined back by source order: whole raw rows are shuffled once and
    never sorted, and many copies of one row never meet in one task.
    """
    has_value = F.col(rules.value).isNotNull() if rules.value else F.lit(True)
    firsts = rules.typed(C.drop_exact_duplicates(raw.where(has_value), rules.compared))
    fate = F.when(reduce(Column.__or__, (F.col(c).isNull() for c in rules.required)), "missing_field")
    if "drug" in rules.required:
        fate = fate.when(F.col("drug") == "", "missing_field")
    fate = fate.when(~F.coalesce(rules.good_value(), F.lit(False)), "bad_value")
    if rules.interval:
        fate = fate.when(~C.is_ordered(*rules.interval), "time_order")
    ids = [c for c in ("patient_id", "admission_id") if c in firsts.columns]
    fates = firsts.select(ORD, *ids, fate.alias("fate"))
    if rules.parent:
        known = parents.select(rules.parent).distinct().withColumn("_known", F.lit(True))
        fates = (fates.join(known, rules.parent, "left")
                 .withColumn("fate", F.coalesce("fate", F.when(F.col("_known").isNull(), "no_parent"))).drop("_known"))
    if rules.key:
        first = (fates.where("fate is null").groupBy(rules.key).agg(F.min(ORD).alias(ORD))
                 .select(ORD, F.lit(True).alias("_first")))
        fates = (fates.join(first, ORD, "left")
                 .withColumn("fate", F.coalesce("fate", F.when(F.col("_first").isNull(), "repeated_key"))).drop("_first"))
    if "admission_id" in ids:
        fates = (fates.join(stored.select("admission_id", F.lit(True).alias("_stored")), "admission_id", "left")
                 .withColumn("fate", F.coalesce("fate", F.when(F.col("_stored"), "already_stored"))).drop("_stored"))
    fates = fates.select(ORD, F.coalesce("fate", F.lit("loaded")).alias("_fate"))
    found = F.when(~has_value, "no_value").otherwise(F.coalesce("_fate", F.lit("duplicate")))
    rows = raw.join(fates.hint("shuffle_hash"), ORD, "left").withColumn(
        C.RAW_ROW, F.struct(*(c for c in raw.columns if c != ORD), found.alias("_fate")))
    return rules.typed(rows).withColumn("fate", F.col(f"{C.RAW_ROW}._fate"))


def set_aside(rows: DataFrame) -> DataFrame:
    """The rows that are not kept, with all raw columns and the ``reason``."""
    return rows.where(~F.col("fate").isin(KEPT)).select(f"{C.RAW_ROW}.*", F.col("fate").alias("reason")).drop("_fate")
