"""Clean lab and order rows read back from the texts of stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.functions import comparable_timestamp, parse_timestamp
from clinispark.operators.extract import lab_events, medication_activities
from clinispark.operators.versions import latest_documents

_NUMBER = r"([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
AMOUNT = rf"^{_NUMBER}(?: (.*))?$"
REFERENCE = rf"^ref: {_NUMBER}–{_NUMBER}(?: (.*))?$"
FLAG = r"^flag: (.*)$"
PER_DAY = rf"^{_NUMBER} dose\(s\) per 24h$"


def _group(part: Column, pattern: str, number: int) -> Column:
    """A group of ``pattern`` in a text, null if the text has another form or the group is empty."""
    return F.nullif(F.regexp_extract(part, pattern, number), F.lit(""))


def _part(text: str, pattern: str) -> Column:
    """The first ' | '-separated part of a text that has the form of ``pattern``."""
    return F.get(F.filter(F.split(text, r" \| "), lambda p: p.rlike(pattern)), 0)


def _first(text: str, *others: str) -> Column:
    """The first part of a text, null if it is empty or has one of the forms ``others``."""
    part = F.nullif(F.get(F.split(text, r" \| "), 0), F.lit(""))
    return F.when(~part.rlike("|".join(others)), part)


def _time(col: str) -> Column:
    return parse_timestamp(comparable_timestamp(col))


def current_documents(store: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest document of each admission: its store row, and its ``admission_id`` and ``patient_id``.

    The patient is the one registered for the document's EHR id, null if there are none or several.
    Joins with documents hash the ids, so that no task has to sort the texts it reads.
    """
    owner = (registry.groupBy("ehr_id").agg(F.min("patient_id").alias("patient_id"), F.max("patient_id").alias("_last"))
             .where("patient_id = _last").drop("_last"))
    latest = (latest_documents(store, "admission_id").join(owner, "ehr_id", "left")
              .select("composition_id", F.col("admission_id").alias("number"), "patient_id"))
    return store.join(latest.select("composition_id").hint("shuffle_hash"), "composition_id", "left_semi"), latest


def restored_labs(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Clean lab rows from document events, with ``pos``, the place in the document.

    The conclusion's parts become valuenum and unit (or value, if its first part
    has no amount), the reference range and the flag; absent parts are null.
    """
    rows = (lab_events(docs).drop("admission_id").join(owners.hint("shuffle_hash"), "composition_id")
            .withColumns({"_first": _first("conclusion", REFERENCE, FLAG), "_ref": _part("conclusion", REFERENCE)}))
    first, ref = F.col("_first"), F.col("_ref")
    return rows.select(
        "patient_id", F.col("number").alias("admission_id"), F.col("event_pos").alias("pos"), "lab_item_id",
        _time("event_time").alias("observation_time"), F.when(~first.rlike(AMOUNT), first).alias("value"),
        _group(first, AMOUNT, 1).cast("double").alias("valuenum"),
        F.coalesce(_group(first, AMOUNT, 2), _group(ref, REFERENCE, 3)).alias("unit"),
        _group(ref, REFERENCE, 1).cast("double").alias("ref_range_lower"),
        _group(ref, REFERENCE, 2).cast("double").alias("ref_range_upper"),
        _group(_part("conclusion", FLAG), FLAG, 1).alias("flag"))


def restored_orders(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Clean order rows from document activities, with ``pos`` and ``value`` (directions without an amount).

    Directions end in the route, which the document also holds by itself; what
    stands between amount and route is the unit.
    """
    rows = (medication_activities(docs).drop("admission_id").join(owners.hint("shuffle_hash"), "composition_id")
            .withColumn("route", F.nullif("route", F.lit(""))).withColumn("_first", _first("directions", PER_DAY)))
    first = F.col("_first")
    rest, route = _group(first, AMOUNT, 2), F.col("route")
    unit = (F.when(rest == route, None)
            .when(rest.endswith(F.concat(F.lit(" "), route)), F.substring(rest, F.lit(1), F.length(rest) - F.length(route) - 1))
            .otherwise(rest))
    return rows.select(
        "patient_id", F.col("number").alias("admission_id"), F.col("activity_pos").alias("pos"),
        _time("start_time").alias("med_start_time"), _time("stop_time").alias("med_stop_time"), "drug",
        _group(first, AMOUNT, 1).cast("double").alias("dose_value"), unit.alias("dose_unit"),
        _group(_part("directions", PER_DAY), PER_DAY, 1).cast("double").alias("doses_per_24_hrs"), "route",
        F.when(~first.rlike(AMOUNT), first).alias("value"))


def restored_rows(labs: DataFrame, orders: DataFrame) -> DataFrame:
    """Restored labs and orders in one table, a row for each event or activity."""
    def none(kind):
        return F.lit(None).cast(kind)

    return labs.select(
        "admission_id", F.lit("lab").alias("kind"), "pos", "patient_id", F.col("lab_item_id").cast("string").alias("item"),
        F.col("observation_time").alias("start_time"), none("timestamp_ntz").alias("stop_time"),
        F.col("valuenum").alias("amount"), "unit", "value", F.col("ref_range_lower").alias("ref_lower"),
        F.col("ref_range_upper").alias("ref_upper"), "flag", none("string").alias("route"),
        none("double").alias("per_day")).unionByName(orders.select(
            "admission_id", F.lit("medication").alias("kind"), "pos", "patient_id", F.col("drug").alias("item"),
            F.col("med_start_time").alias("start_time"), F.col("med_stop_time").alias("stop_time"),
            F.col("dose_value").alias("amount"), F.col("dose_unit").alias("unit"), "value",
            none("double").alias("ref_lower"), none("double").alias("ref_upper"), none("string").alias("flag"), "route",
            F.col("doses_per_24_hrs").alias("per_day")))
