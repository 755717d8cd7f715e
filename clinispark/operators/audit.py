"""Audits of the source, the registry and the store, and per-admission summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinispark.functions import normalize_id, parse_timestamp, strict_integer, strip_text
from clinispark.operators.extract import lab_events, numeric_results
from clinispark.operators.quality import orphan_rows
from clinispark.operators.registry import resolve_patient
from clinispark.schemas import ORD
from clinispark.sources.store import loaded_admission_ids, template_documents


def orphan_links(patients: DataFrame, admissions: DataFrame, labs: DataFrame,
                 prescriptions: DataFrame) -> DataFrame:
    """Child rows without a parent, per link, before the removal cascade hides them.

    Takes the cleaned tables *without* their keep-if-parent-exists step.
    One row per (link, patient_id, admission_id) with the rows it stands for.
    """
    def link(name, child, parent, key):
        return (orphan_rows(child, parent, key, key)
                .groupBy("patient_id", "admission_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("link"), "patient_id", "admission_id", "n_rows"))
    return (link("admissions->patients", admissions, patients, "patient_id")
            .unionByName(link("labs->admissions", labs, admissions, "admission_id"))
            .unionByName(link("prescriptions->admissions", prescriptions, admissions,
                              "admission_id")))


def duplicate_keys(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Patient and admission keys held by more than one clean row (null is one key)."""
    def dupes(df, table, key):
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                        "n_rows", (F.col("n_rows") - 1).alias("surplus")))
    return dupes(patients, "patients", "patient_id").unionByName(
        dupes(admissions, "admissions", "admission_id"))


def time_order_violations(raw_admissions: DataFrame) -> DataFrame:
    """Distinct raw admissions whose discharge parses earlier than their admit time."""
    df = raw_admissions.select(
        normalize_id("hadm_id").alias("hadm_id"), normalize_id("subject_id").alias("subject_id"),
        parse_timestamp(strip_text("admittime")).alias("admit_time"),
        parse_timestamp(strip_text("dischtime")).alias("discharge_time"))
    return df.where(F.col("discharge_time") < F.col("admit_time")).distinct()


def lab_items_per_day(labs: DataFrame, filings: DataFrame) -> DataFrame:
    """Per admission and chart day: clean results, distinct items, and results filed again unchanged.

    ``filings`` are the lab rows before duplicates were removed.  Re-delivered
    copies share their labevent_id and count once; results without a time form
    one row per admission.
    """
    keys = ["admission_id", F.to_date("observation_time").alias("chart_day")]
    results = (labs.groupBy(*keys, "lab_item_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("admission_id", "chart_day")
               .agg(F.sum("n").alias("n_results"), F.count("lab_item_id").alias("n_items")))
    filed = (filings.select(*keys, "labevent_id").distinct()
             .groupBy(F.col("admission_id").alias("a"), F.col("chart_day").alias("d"))
             .agg(F.count("labevent_id").alias("n_filed")))
    return (results.join(filed, (F.col("admission_id") == F.col("a")) & F.col("chart_day").eqNullSafe(F.col("d")))
            .select("admission_id", "chart_day", "n_results", "n_items",
                    (F.col("n_filed") - F.col("n_results")).alias("n_refiled")))


def receipts_per_patient(admissions: DataFrame, receipts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per patient with clean admissions: documents that a load committed, and admissions it skipped."""
    committed = receipts.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_committed"), F.array_sort(F.collect_list("admission_id")).alias("committed_ids"),
        F.sum("n_labs").alias("n_labs"), F.sum("n_meds").alias("n_meds"))
    return (admissions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_admissions"))
            .join(registry.select("patient_id", "ehr_id"), "patient_id", "left")
            .join(committed, "patient_id", "left")
            .select("patient_id", "ehr_id", "n_admissions",
                    F.coalesce("n_committed", F.lit(0)).alias("n_committed"),
                    (F.col("n_admissions") - F.coalesce("n_committed", F.lit(0))).alias("n_skipped"),
                    F.coalesce("committed_ids", F.array().cast("array<bigint>")).alias("committed_ids"),
                    F.coalesce("n_labs", F.lit(0)).alias("n_labs"), F.coalesce("n_meds", F.lit(0)).alias("n_meds")))


def encounter_summary(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Per clean admission row: document start and end, lab and order counts."""
    n_labs = labs.groupBy("admission_id").agg(F.count(F.lit(1)).alias("n_labs"))
    n_meds = prescriptions.groupBy("admission_id").agg(F.count(F.lit(1)).alias("n_meds"))
    return (admissions.join(n_labs, "admission_id", "left").join(n_meds, "admission_id", "left")
            .select("admission_id", F.col("admit_time").alias("start_time"),
                    F.coalesce("discharge_time", "admit_time").alias("end_time"),
                    F.coalesce("n_labs", F.lit(0)).alias("n_labs"),
                    F.coalesce("n_meds", F.lit(0)).alias("n_meds")))


def load_summary(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame,
                 registry: DataFrame, store: DataFrame) -> DataFrame:
    """Per distinct clean admission: stored, unmapped (no EHR id) or pending, with counts.

    A stored admission also gets the composition_id of its earliest stored
    document (ties by smallest composition_id).
    """
    first = (admissions.groupBy("admission_id")
             .agg(F.min_by("patient_id", F.col(ORD)).alias("patient_id")))
    loaded = loaded_admission_ids(store).withColumn("loaded", F.lit(True))
    docs = (template_documents(store)
            .select(strict_integer("admission_id").alias("admission_id"), "composition_id",
                    "committed_at")
            .where(F.col("admission_id").isNotNull())
            .groupBy("admission_id")
            .agg(F.min_by("composition_id", F.struct("committed_at", "composition_id"))
                 .alias("composition_id")))
    registered = registry.select("patient_id").distinct().withColumn("registered", F.lit(True))
    n_labs = labs.groupBy("admission_id").agg(F.count(F.lit(1)).alias("n_labs"))
    n_meds = prescriptions.groupBy("admission_id").agg(F.count(F.lit(1)).alias("n_meds"))
    out = (first.join(loaded, "admission_id", "left").join(docs, "admission_id", "left")
           .join(registered, "patient_id", "left")
           .join(n_labs, "admission_id", "left").join(n_meds, "admission_id", "left"))
    status = (F.when(F.col("loaded"), "stored").when(F.col("registered").isNull(), "unmapped")
              .otherwise("pending"))
    return out.select("admission_id", status.alias("status"),
                      F.when(F.col("loaded"), F.col("composition_id")).alias("composition_id"),
                      F.coalesce("n_labs", F.lit(0)).alias("n_labs"),
                      F.coalesce("n_meds", F.lit(0)).alias("n_meds"))


def store_duplicate_documents(store: DataFrame) -> DataFrame:
    """Admission numbers with more than one encounter document, and the earliest document."""
    docs = (template_documents(store)
            .select(normalize_id("admission_id").alias("admission_id"), "composition_id",
                    "committed_at")
            .where(F.col("admission_id").isNotNull()))
    return (docs.groupBy("admission_id")
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 F.min_by("composition_id", F.struct("committed_at", "composition_id"))
                 .alias("first_composition_id"))
            .where(F.col("n_documents") > 1))


def orphan_documents(store: DataFrame, registry: DataFrame, admissions: DataFrame) -> DataFrame:
    """Encounter documents whose EHR id or admission is unknown (one row per reason)."""
    docs = template_documents(store).select(
        "composition_id", "ehr_id", normalize_id("admission_id").alias("admission_number"))
    unknown_ehr = (docs.join(registry.select("ehr_id"), "ehr_id", "left_anti")
                   .select("composition_id", F.lit("unknown_ehr").alias("reason")))
    known_adm = admissions.select(F.col("admission_id").alias("admission_number"))
    unknown_adm = (docs.join(known_adm, "admission_number", "left_anti")
                   .select("composition_id", F.lit("unknown_admission").alias("reason")))
    return unknown_ehr.unionByName(unknown_adm).distinct()


def registry_gaps(patients: DataFrame, admissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct clean patients without an EHR id, with their clean admission rows."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    gaps = ids.join(registry.select("patient_id"), "patient_id", "left_anti")
    counts = admissions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_admissions"))
    return (gaps.join(counts, "patient_id", "left")
            .select("patient_id", F.coalesce("n_admissions", F.lit(0)).alias("n_admissions")))


def stale_registry_entries(registry: DataFrame, patients: DataFrame, store: DataFrame) -> DataFrame:
    """Registry rows whose patient left the clean source, with their stored documents (any template)."""
    stale = registry.join(patients.select("patient_id").where(F.col("patient_id").isNotNull()),
                          "patient_id", "left_anti")
    counts = store.groupBy("ehr_id").agg(F.count(F.lit(1)).alias("n_documents"))
    return (stale.join(counts, "ehr_id", "left")
            .select("patient_id", "ehr_id", F.coalesce("n_documents", F.lit(0)).alias("n_documents")))


def lab_value_percentiles(labs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per lab item: exact count and approximate median and 95th percentile of valuenum.

    ``percentile_approx`` keeps a bounded sketch per item and merges partial
    sketches across partitions, so an item holding a large share of rows is
    never sorted in one task; rank error is at most n / ``accuracy``.
    """
    pct = F.percentile_approx("valuenum", [0.5, 0.95], accuracy)
    return (labs.where(F.col("valuenum").isNotNull()).groupBy("lab_item_id")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("lab_item_id", "n", F.get("_p", 0).alias("p50"), F.get("_p", 1).alias("p95")))


def patient_lab_history(store: DataFrame, registry: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient, lab item and unit: results over all stored encounters, abnormal ones, first and latest value.

    Of several documents of one patient's admission only the one committed last
    counts (ties: largest id).  First and last go by time, then document, then
    place in the document; both come from one aggregate that merges.  Joins with
    documents hash the ids, so that no task has to sort the texts it reads.
    """
    docs = resolve_patient(template_documents(store), registry, patients).where("patient_id is not null")
    dated = docs.join(store.select("composition_id", "committed_at"), "composition_id")
    # A document without an admission number stands for itself.
    stay = F.coalesce(F.col("admission_number").cast("string"), F.concat(F.lit("document "), "composition_id"))
    latest = (dated.groupBy("patient_id", stay.alias("stay"))
              .agg(F.max(F.struct("committed_at", "composition_id"))["composition_id"].alias("composition_id"))
              .select("patient_id", "composition_id").hint("shuffle_hash"))
    events = numeric_results(lab_events(store.join(latest, "composition_id", "left_semi"))).join(latest, "composition_id")
    place = F.struct("time", "composition_id", "event_pos")
    first, last = (f(F.struct("time", "value"), place) for f in (F.min_by, F.max_by))
    return (events.groupBy("patient_id", "lab_item_id", "unit")
            .agg(F.count(F.lit(1)).alias("n_results"), F.count_if("is_abnormal").alias("n_abnormal"),
                 first.alias("first"), last.alias("last"))
            .select("patient_id", "lab_item_id", "unit", "n_results", "n_abnormal", F.col("first.time").alias("first_time"),
                    F.col("first.value").alias("first_value"), F.col("last.time").alias("last_time"),
                    F.col("last.value").alias("last_value")))

