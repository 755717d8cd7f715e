"""Stored documents against their admissions: which are outdated, in what, and the ids of their next versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.functions import (
    comparable_timestamp,
    iso_seconds,
    lab_conclusion,
    lab_test_name,
    medication_directions,
    normalize_id,
)
from clinispark.operators.compose import first_per_key
from clinispark.operators.extract import episode_fields, lab_events, medication_activities
from clinispark.sources.store import scan_compositions, template_documents

STAY_FIELDS = ["start", "end", "reason", "source", "destination"]


def latest_documents(store: DataFrame, key: str = "admission_number") -> DataFrame:
    """Per admission number, the encounter document committed last (ties: largest id), without its text."""
    docs = template_documents(store).select("composition_id", "ehr_id", "committed_at",
                                            normalize_id("admission_id").alias(key))
    last = F.max(F.struct("committed_at", "composition_id", "ehr_id")).alias("d")
    return docs.where(F.col(key).isNotNull()).groupBy(key).agg(last).select(key, "d.*")


def next_version_id(composition_id) -> Column:
    """The id with the number after its last '::' raised by one; '::2' is added where there is none."""
    number = F.regexp_extract(composition_id, r"::(\d+)$", 1)
    raised = (F.nullif(number, F.lit("")).cast("decimal(38,0)") + 1).cast("decimal(38,0)").cast("string")
    return F.when(number != "", F.concat(F.regexp_replace(composition_id, r"\d+$", ""), raised)).otherwise(
        F.concat(composition_id, F.lit("::2")))


def row_changes(old: DataFrame, new: DataFrame, key: str, fields: Sequence[str], name: str) -> DataFrame:
    """Per ``key``: rows of ``new`` beyond those of ``old`` (``<name>_added``) and the reverse (``<name>_removed``).

    Repeats count, order doesn't, nulls are equal.  Rows are first counted by
    all their fields, so a key with very many rows spreads over all tasks.
    """
    both = (old.select(key, *fields, F.lit(-1).alias("_n")).unionByName(new.select(key, *fields, F.lit(1).alias("_n")))
            .groupBy(key, *fields).agg(F.sum("_n").alias("_n")).where("_n != 0"))
    return both.groupBy(key).agg(F.sum(F.greatest("_n", F.lit(0))).alias(f"{name}_added"),
                                 F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias(f"{name}_removed"))


def outdated_documents(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame, store: DataFrame) -> DataFrame:
    """Admissions whose latest stored document differs from what their clean rows would give now.

    Output: admission_id, ehr_id, previous_id, committed_at, composition_id (of
    the next version), stay_changed, labs_added, labs_removed, orders_added,
    orders_removed.  Times compare to the second, texts exactly.
    """
    stays = first_per_key(admissions.where(F.col("admission_id").isNotNull()), "admission_id")
    latest = latest_documents(store, "admission_id").join(stays.select("admission_id"), "admission_id", "left_semi")
    docs = store.join(latest.select("composition_id"), "composition_id", "left_semi")
    number = normalize_id("admission_id").alias("admission_id")

    old_labs = lab_events(docs).select(number, "test_name", comparable_timestamp("event_time").alias("time"), "conclusion")
    new_labs = labs.join(latest, "admission_id", "left_semi").select(
        "admission_id", lab_test_name("lab_item_id").alias("test_name"), iso_seconds("observation_time").alias("time"),
        lab_conclusion("valuenum", "value", "unit", "ref_range_lower", "ref_range_upper", "flag").alias("conclusion"))
    old_orders = medication_activities(docs).select(number, "drug", "directions", F.col("start_time").alias("start"),
                                                    F.col("stop_time").alias("stop"))
    new_orders = prescriptions.join(latest, "admission_id", "left_semi").select(
        "admission_id", "drug", medication_directions("dose_value", "dose_unit", "route", "doses_per_24_hrs")
        .alias("directions"), iso_seconds("med_start_time").alias("start"), iso_seconds("med_stop_time").alias("stop"))

    new_stay = stays.select("admission_id", iso_seconds("admit_time").alias("start"),
                            iso_seconds(F.coalesce("discharge_time", "admit_time")).alias("end"),
                            F.col("admission_type").alias("reason"), F.col("admission_location").alias("source"),
                            F.col("discharge_location").alias("destination"))
    old_stay = (scan_compositions(docs).select("composition_id", comparable_timestamp("start_time").alias("old_start"),
                                               comparable_timestamp("end_time").alias("old_end"))
                .join(episode_fields(docs).select("composition_id", *(F.col(c).alias(f"old_{c}") for c in STAY_FIELDS[2:])),
                      "composition_id"))
    same = [F.nullif(F.col(c), F.lit("")).eqNullSafe(F.nullif(F.col(f"old_{c}"), F.lit(""))) for c in STAY_FIELDS]
    stay = (latest.join(new_stay, "admission_id").join(old_stay, "composition_id")
            .select("admission_id", "ehr_id", F.col("composition_id").alias("previous_id"), "committed_at",
                    (~F.array_min(F.array(*same))).alias("stay_changed")))
    counts = [f"{kind}_{change}" for kind in ("labs", "orders") for change in ("added", "removed")]
    changed = (stay.join(row_changes(old_labs, new_labs, "admission_id", ["test_name", "time", "conclusion"], "labs"),
                         "admission_id", "left")
               .join(row_changes(old_orders, new_orders, "admission_id", ["drug", "directions", "start", "stop"], "orders"),
                     "admission_id", "left").fillna(0, counts))
    return (changed.where(F.col("stay_changed") | (F.greatest(*counts) > 0))
            .select("admission_id", "ehr_id", "previous_id", "committed_at",
                    next_version_id(F.col("previous_id")).alias("composition_id"), "stay_changed", *counts))
