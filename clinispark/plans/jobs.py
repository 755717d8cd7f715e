"""End-to-end jobs: clean stage, incremental load and the whole standardisation.

Each stage also runs alone.  Tables that later stages reuse are written and
read back, which cuts the lineage and survives lost executors; the new
documents of a load are staged before they are appended, so the receipts
never have to be recomputed against an already updated store.
"""

from __future__ import annotations

import re
from functools import cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinispark.operators import cleaning as C
from clinispark.operators.compose import (
    DEFAULT_PROFILE,
    DocumentProfile,
    build_compositions,
    composition_json,
    first_per_key,
)
from clinispark.operators.fates import KEPT, RULES, set_aside, with_fates
from clinispark.operators.quality import gate_passed, quality_gate
from clinispark.operators.reconcile import REPORT_SCHEMA, document_facts, report_parts
from clinispark.operators.registry import (
    COMPOSITION_NAMESPACE,
    new_registry_rows,
    recovered_pairs,
    second_ehrs,
    uuid_text,
)
from clinispark.operators.restore import current_documents, restored_labs, restored_orders, restored_rows
from clinispark.operators.versions import outdated_documents
from clinispark.plans.tables import CleanTables
from clinispark.schemas import CLEAN_SCHEMAS, ORD
from clinispark.session import fresh_dir, setting
from clinispark.sources import rest
from clinispark.sources.records import read_records
from clinispark.sources.store import TEXT_COMPRESSION, DocumentStore, Registry, loaded_admission_ids

SYSTEM_ID = "clinispark.local"
TABLES = ["patients", "admissions", "labs", "prescriptions"]
RECEIPT_COLUMNS = ["admission_id", "patient_id", "ehr_id", "composition_id", "n_labs", "n_meds"]


def _write_wide(rows: DataFrame, path: str) -> None:
    """Write rows whose columns are long expressions, such as documents.

    The JVM never compiles methods over 8000 bytes, so by default Spark's
    generated code for such rows would run interpreted; with this limit Spark splits it.
    """
    with setting(rows.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"):
        rows.write.option("compression", TEXT_COMPRESSION).parquet(path)


# --------------------------------------------------------------------------- clean stage
def clean_stage(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> tuple[CleanTables, DataFrame]:
    """Clean the four raw tables with the cascade and write them to ``out_dir``.

    Each table is written (overwriting) and read back before the next one
    uses it, so no cleaner runs twice.  The written tables keep ``_ord``.
    Returns the clean tables as read back and a per-table row-count summary.
    """
    def write(df, name):
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    patients = write(C.clean_patients(raw["patients"]), "patients")
    admissions = write(C.clean_admissions(raw["admissions"], patients), "admissions")
    labs = write(C.clean_labs(raw["labs"], admissions), "labs")
    prescriptions = write(C.clean_prescriptions(raw["prescriptions"], admissions), "prescriptions")
    clean = CleanTables(patients, admissions, labs, prescriptions)
    counts = None
    for name in TABLES:
        row = _pair_counts(raw[name], clean.as_dict()[name]).select(
            F.lit(name).alias("table_name"), "raw_rows", "clean_rows")
        counts = row if counts is None else counts.unionByName(row)
    return clean, counts


def _pair_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    both = (raw.select(F.lit(1).alias("r"), F.lit(0).alias("c"))
            .unionByName(clean.select(F.lit(0).alias("r"), F.lit(1).alias("c"))))
    return both.agg(F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("raw_rows"),
                    F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("clean_rows"))


# --------------------------------------------------------------------------- registry recovery
def recover_registry(spark: SparkSession, store: DocumentStore, admissions: DataFrame, registry: Registry,
                     review_dir: str) -> DataFrame:
    """Write a new registry from the stored documents; pairs in conflict go to ``review_dir``.

    Restored patients keep their EHR, so later loads give none a second one.
    Returns all pairs (see :func:`~clinispark.operators.registry.recovered_pairs`).
    """
    pairs_dir = fresh_dir(spark, "recovered-pairs")
    recovered_pairs(store.read(spark), admissions).write.parquet(pairs_dir)
    pairs = spark.read.parquet(pairs_dir)
    registry.append(pairs.where("status = 'restored'").withColumnRenamed("first_committed_at", "created_at"))
    pairs.where("status = 'conflict'").write.parquet(review_dir)
    return pairs


def merge_second_ehrs(spark: SparkSession, store: DocumentStore, admissions: DataFrame, registry: Registry,
                      repaired_store: DocumentStore, repaired_registry: Registry, removed_dir: str) -> DataFrame:
    """Write a store and a registry in which each patient has one EHR and each admission one document.

    Moved documents keep their id and text; removed ones go to ``removed_dir``.
    Patients whose EHR ids hold documents of others stay as they are.  Returns
    one row per patient with documents (see
    :func:`~clinispark.operators.registry.second_ehrs`), with n_removed and
    n_moved.  A repair of the repaired store changes nothing.
    """
    run = fresh_dir(spark, "second-ehrs")
    for name, rows in zip(("patients", "plan"), second_ehrs(store.read(spark), admissions), strict=True):
        rows.write.parquet(f"{run}/{name}")
    patients, plan = (spark.read.parquet(f"{run}/{name}") for name in ("patients", "plan"))
    changes = plan.where("is_removed or is_moved").select("composition_id", F.col("ehr_id").alias("new_ehr_id"), "is_removed")
    # The changes are hashed, so the documents stream past them; a merge join would sort all their texts.
    joined = store.read(spark).join(changes.hint("shuffle_hash"), "composition_id", "left")
    joined.write.option("compression", TEXT_COMPRESSION).parquet(f"{run}/documents")
    docs = spark.read.schema(joined.schema).parquet(f"{run}/documents")
    (docs.where("is_removed").drop("new_ehr_id", "is_removed")
     .write.option("compression", TEXT_COMPRESSION).parquet(removed_dir))
    repaired_store.append(docs.where("is_removed is null or not is_removed")
                          .withColumn("ehr_id", F.coalesce("new_ehr_id", "ehr_id")))
    kept = patients.where("status != 'conflict'").select("patient_id", F.col("ehr_id").alias("kept_ehr_id"))
    repaired_registry.append(
        registry.read(spark).join(kept, "patient_id", "full")
        .select("patient_id", F.coalesce("kept_ehr_id", "ehr_id").alias("ehr_id"),
                F.coalesce("created_at", F.localtimestamp()).alias("created_at")))
    counts = plan.groupBy("patient_id").agg(F.count_if("is_removed").alias("n_removed"), F.count_if("is_moved").alias("n_moved"))
    return (patients.join(counts, "patient_id", "left").fillna(0, ["n_removed", "n_moved"])
            .select("patient_id", "status", "ehr_id", "n_ehrs", "n_documents", "n_removed", "n_moved"))


def restore_tables(spark: SparkSession, store: DataFrame, registry: DataFrame, out_dir: str) -> DataFrame:
    """Write the labs and orders of all stored admissions to ``out_dir`` under their clean names; return both."""
    docs, owners = current_documents(store, registry)
    for name, rows in (("labs", restored_labs(docs, owners)), ("prescriptions", restored_orders(docs, owners))):
        rows.write.parquet(f"{out_dir}/{name}")
    return restored_rows(spark.read.parquet(f"{out_dir}/labs"), spark.read.parquet(f"{out_dir}/prescriptions"))


# --------------------------------------------------------------------------- incremental load
def register_patients(spark: SparkSession, patients: DataFrame, registry: Registry) -> int:
    """Append registry rows for patients without one; never overwrite.  Returns rows added."""
    new = new_registry_rows(patients, registry.read(spark))
    staged_dir = fresh_dir(spark, "registry-stage")
    new.write.parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    added = staged.count()
    if added:
        registry.append(staged)
    return added


def load_candidates(clean: CleanTables, store_rows: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Admissions to store now: listed patients, not yet stored, first row per id, with EHR id."""
    listed = clean.admissions.join(clean.patients.select("patient_id"), "patient_id", "left_semi")
    fresh = listed.join(loaded_admission_ids(store_rows), "admission_id", "left_anti")
    first = first_per_key(fresh, "admission_id", ORD)
    return first.join(registry_rows.select("patient_id", "ehr_id"), "patient_id", "inner")


def new_documents(clean: CleanTables, candidates: DataFrame,
                  profile: DocumentProfile = DEFAULT_PROFILE) -> DataFrame:
    """Store rows plus receipt fields for the candidate admissions.

    Children are cut to the candidate admissions before they are nested.
    """
    keys = candidates.select("admission_id")
    labs = clean.labs.join(keys, "admission_id", "left_semi")
    rx = clean.prescriptions.join(keys, "admission_id", "left_semi")
    docs = build_compositions(candidates.drop("ehr_id", ORD), labs, rx, profile)
    docs = docs.join(candidates.select("admission_id", "ehr_id"), "admission_id")
    uid = uuid_text(F.lit(COMPOSITION_NAMESPACE), F.col("ehr_id"),
                    F.col("admission_id").cast("string"))
    return docs.select(
        F.concat_ws("::", uid, F.lit(SYSTEM_ID), F.lit("1")).alias("composition_id"),
        "ehr_id", F.lit(profile.template_id).alias("template_id"),
        F.col("admission_id").cast("string").alias("admission_id_text"),
        F.localtimestamp().alias("committed_at"),
        composition_json("document").alias("composition"),
        "admission_id", "patient_id", "n_labs", "n_meds")


def load_incremental(spark: SparkSession, clean: CleanTables, registry: Registry,
                     store: DocumentStore, profile: DocumentProfile = DEFAULT_PROFILE) -> DataFrame:
    """Register new patients, store one document per new admission, return receipts.

    A second run adds nothing; a rerun after a stop stores only what is missing.
    """
    register_patients(spark, clean.patients, registry)
    candidates = load_candidates(clean, store.read(spark), registry.read(spark))
    staged_dir = fresh_dir(spark, "documents-stage")
    _write_wide(new_documents(clean, candidates, profile), staged_dir)
    staged = spark.read.parquet(staged_dir)
    store.append(staged.select("composition_id", "ehr_id", "template_id",
                               F.col("admission_id_text").alias("admission_id"), "committed_at",
                               "composition"))
    return staged.select(*RECEIPT_COLUMNS)


def refresh_documents(spark: SparkSession, clean: CleanTables, store: DocumentStore,
                      profile: DocumentProfile = DEFAULT_PROFILE) -> DataFrame:
    """Store a new version of every document that no longer matches its admission; return what changed.

    New versions go under the old document's EHR id and are committed after it;
    old versions stay as they are.  A second run adds nothing.
    """
    found = outdated_documents(clean.admissions, clean.labs, clean.prescriptions, store.read(spark))
    changes_dir, staged_dir = fresh_dir(spark, "outdated"), fresh_dir(spark, "versions-stage")
    found.write.parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)

    def cut(rows):
        return rows.join(changes.select("admission_id"), "admission_id", "left_semi")

    docs = build_compositions(cut(clean.admissions), cut(clean.labs), cut(clean.prescriptions), profile)
    later = F.greatest(F.localtimestamp(), F.col("committed_at") + F.expr("INTERVAL 1 MICROSECOND"))
    (docs.select("admission_id", composition_json("document").alias("composition")).join(changes, "admission_id")
     .select("composition_id", "ehr_id", F.lit(profile.template_id).alias("template_id"),
             F.col("admission_id").cast("string").alias("admission_id"), later.alias("committed_at"), "composition")
     .write.parquet(staged_dir))
    store.append(spark.read.parquet(staged_dir))
    return changes.drop("ehr_id", "committed_at")


def load_remote(spark: SparkSession, clean: CleanTables, registry: Registry, store: DocumentStore,
                endpoint: str, transport=None, profile: DocumentProfile = DEFAULT_PROFILE, outbox: str | None = None,
                **settings) -> DataFrame:
    """Load a remote document server; return one receipt per posted document.

    EHRs are created for patients without one and the returned ids are saved in
    the registry; then each new document is posted under its patient's saved id.
    Documents that arrived are noted in the store, so a second run posts only
    what is missing.  After a run that was stopped, run again with the same
    ``outbox`` folder: documents that arrived without a receipt aren't posted twice.
    """
    patients = new_registry_rows(clean.patients, registry.read(spark))
    created = rest.provision_ehrs(patients, endpoint, transport, **settings)
    registry.append(rest.registry_rows_from_receipts(created))
    candidates = load_candidates(clean, store.read(spark), registry.read(spark))
    staged_dir = fresh_dir(spark, "remote-stage")
    new_documents(clean, candidates, profile).write.parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    receipts = rest.post_compositions(staged.select("ehr_id", "admission_id", "composition"), endpoint, transport,
                                      outbox=outbox, **settings)
    arrived = receipts.where("composition_id is not null").select("admission_id", "composition_id")
    store.append(staged.drop("composition_id", "admission_id").withColumnRenamed("admission_id_text", "admission_id")
                 .join(arrived, "admission_id"))
    return receipts


# --------------------------------------------------------------------------- whole job
def standardize(spark: SparkSession, raw: dict[str, DataFrame], registry: Registry,
                store: DocumentStore, clean_dir: str, k: int | None = 10,
                profile: DocumentProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean, gate, load and reconcile; stop before loading when the gate fails.

    Output: stage ('gate' or 'reconcile'), seq, check, observed, status.
    """
    clean, _ = clean_stage(spark, raw, clean_dir)
    return load_gated(spark, clean, registry, store, k, profile).drop("expected")


def load_gated(spark: SparkSession, clean: CleanTables, registry: Registry, store: DocumentStore,
               k: int | None = None, profile: DocumentProfile = DEFAULT_PROFILE) -> DataFrame:
    """Gate clean tables, load them and reconcile ``k`` admissions (default: all); nothing is stored if the gate fails.

    Output: stage ('gate' or 'reconcile'), seq, check, expected, observed, status.
    """
    gate_dir = fresh_dir(spark, "gate")
    quality_gate(spark, clean.as_dict()).write.parquet(gate_dir)
    gate = spark.read.parquet(gate_dir)
    rows = gate.select(F.lit("gate").alias("stage"), "seq", "check", F.lit(None).cast("long").alias("expected"),
                       "observed", "status")
    if not gate_passed(gate):
        return rows
    load_incremental(spark, clean, registry, store, profile)
    report = reconcile_saved(spark, clean, registry, store, k)
    return rows.unionByName(report.select(F.lit("reconcile").alias("stage"), "*"))


def load_sound_rows(spark: SparkSession, raw: dict[str, DataFrame], registry: Registry, store: DocumentStore,
                    aside_dir: str) -> DataFrame:
    """Load what is sound of the raw tables and account for every raw row.

    Faulty rows are written to ``aside_dir``, one table each, with all raw
    columns and their reason; the others must pass the quality gate before
    anything is stored.  Returns the rows of each table by fate (see
    :mod:`~clinispark.operators.fates`); a second run stores nothing.
    """
    run, stored, marked = fresh_dir(spark, "fates"), loaded_admission_ids(store.read(spark)), {}
    parents = {"admissions": "patients", "labs": "admissions", "prescriptions": "admissions"}
    for name in TABLES:
        above = marked[parents[name]].where(F.col("fate").isin(KEPT)) if name in parents else None
        with_fates(raw[name], RULES[name], above, stored).write.parquet(f"{run}/{name}")
        marked[name] = spark.read.parquet(f"{run}/{name}")
        set_aside(marked[name]).write.parquet(f"{aside_dir}/{name}")
    clean = CleanTables(**{name: rows.where(F.col("fate").isin(KEPT)).select(*CLEAN_SCHEMAS[name].names, ORD)
                           for name, rows in marked.items()})
    gate_dir = fresh_dir(spark, "gate")
    quality_gate(spark, clean.as_dict()).write.parquet(gate_dir)
    if not gate_passed(spark.read.parquet(gate_dir)):
        raise ValueError(f"nothing was stored, as the remaining rows fail the quality gate: see {gate_dir}")
    load_incremental(spark, clean, registry, store)
    return reduce(DataFrame.unionByName, (
        rows.groupBy(F.lit(name).alias("table_name"), "fate").agg(F.count(F.lit(1)).alias("n_rows"))
        for name, rows in marked.items()))


def load_records(spark: SparkSession, paths: dict[str, str], registry: Registry, store: DocumentStore,
                 clean_dir: str) -> DataFrame:
    """Load the clean JSON records of an earlier run, as :func:`load_gated` does with clean tables.

    ``paths`` gives a file or folder for each of the four clean tables; a missing one is an error.
    """
    tables = {}
    for name in TABLES:
        path = f"{clean_dir.rstrip('/')}/{name}"
        read_records(spark, paths[name], CLEAN_SCHEMAS[name], ordered=True).write.mode("overwrite").parquet(path)
        tables[name] = spark.read.parquet(path)
    return load_gated(spark, CleanTables(**tables), registry, store)


#: Error conditions of files that are absent or damaged.
UNREADABLE = re.compile("PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE|UNABLE_TO_INFER_SCHEMA")


def reconcile_saved(spark: SparkSession, clean: CleanTables, registry: Registry, store: DocumentStore,
                    k: int | None = 10) -> DataFrame:
    """The reconciliation report of a saved store and registry.

    Where one of them can't be read, the rows that need it fail without an
    observed value and the others are reported as usual.  Each document is
    parsed once for all checks.
    """
    @cache
    def facts():
        path = fresh_dir(spark, "document-facts")
        _write_wide(document_facts(store.read(spark)), path)
        return spark.read.parquet(path)

    parts = report_parts(clean.patients, clean.admissions, clean.labs, clean.prescriptions,
                         lambda: store.read(spark), lambda: registry.read(spark), k, facts=facts)
    path = fresh_dir(spark, "report")
    try:
        reduce(DataFrame.unionByName, [compute() for _, compute in parts]).write.parquet(path)
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if not UNREADABLE.search(str(error)):
            raise
    rows = []
    for names, compute in parts:
        try:
            rows += compute().collect()  # four rows at most
        except (PySparkException, Py4JJavaError) as error:
            if not UNREADABLE.search(str(error)):
                raise
            rows += [(seq, check, None, None, "FAIL") for seq, check in names.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def overall_status(report: DataFrame) -> str:
    """'FAIL' if any row failed, else 'WARN' if any warned, else 'PASS'."""
    row = report.agg(F.count_if(F.col("status") == "FAIL").alias("f"),
                     F.count_if(F.col("status") == "WARN").alias("w")).first()
    return "FAIL" if row["f"] else ("WARN" if row["w"] else "PASS")
