"""One entry function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``hosp_patients``,
``hosp_admissions``, ``hosp_labevents``, ``hosp_prescriptions``,
``ehr_registry``, ``ehr_compositions``, ``aql_result_sets``,
``template_constraints``).  Queries that write (clean stage, registry,
loads) write below the session's shared folder, never into ``tables_dir``:
the registry and store found there are treated as read-only snapshots and
new rows go to a fresh append folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinispark.functions import lab_conclusion, lab_test_name, medication_directions as _directions
from clinispark.functions import medication_timing
from clinispark.operators import audit as A
from clinispark.operators import cleaning as C
from clinispark.operators import compose as D
from clinispark.operators import conformance as K
from clinispark.operators import outcomes as O
from clinispark.operators import reconcile as R
from clinispark.operators import registry as J
from clinispark.plans import jobs
from clinispark.plans.tables import CleanTables, clean_tables, raw_tables
from clinispark.schemas import EPISODE_ARCHETYPE, LAB_ARCHETYPE, MEDICATION_ARCHETYPE, RAW_SCHEMAS
from clinispark.session import fresh_dir
from clinispark.sources import store as st
from clinispark.sources.tables import read_raw, table_path


# --------------------------------------------------------------------------- helpers
def _clean(spark: SparkSession, tables_dir: str) -> CleanTables:
    return clean_tables(spark, tables_dir)


def _clean_written(spark: SparkSession, tables_dir: str) -> CleanTables:
    """Clean tables written once below the shared folder and read back.

    For jobs that read the clean tables many times (the reconciliation report,
    every micro-batch of a stream): the cascade (patients into admissions into
    children) is then computed once instead of once per use, and the lineage is
    cut.  Jobs that read each table once stay lazy, which avoids writing the
    largest tables twice.
    """
    clean, _ = jobs.clean_stage(spark, raw_tables(spark, tables_dir), fresh_dir(spark, "clean"))
    return clean


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.DocumentStore(snapshot=table_path(tables_dir, "ehr_compositions")).read(spark)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.Registry(snapshot=table_path(tables_dir, "ehr_registry")).read(spark)


def _writable(spark: SparkSession, tables_dir: str) -> tuple[st.Registry, st.DocumentStore]:
    run = fresh_dir(spark, "ehr-state")
    registry = st.Registry(snapshot=table_path(tables_dir, "ehr_registry"),
                           appended=f"{run}/registry")
    store = st.DocumentStore(snapshot=table_path(tables_dir, "ehr_compositions"),
                             appended=f"{run}/compositions")
    return registry, store


# --------------------------------------------------------------------------- cleaning
def clean_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, filtered patient records."""
    return C.public(_clean(spark, tables_dir).patients, "patients")


def clean_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stays of surviving patients."""
    return C.public(_clean(spark, tables_dir).admissions, "admissions")


def clean_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed numeric lab results of surviving admissions."""
    return C.public(_clean(spark, tables_dir).labs, "labs")


def clean_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, positively dosed orders of surviving admissions."""
    return C.public(_clean(spark, tables_dir).prescriptions, "prescriptions")


def clean_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four clean tables to a fresh folder; raw and clean row counts per table."""
    _, counts = jobs.clean_stage(spark, raw_tables(spark, tables_dir), fresh_dir(spark, "clean"))
    return counts


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned child rows without a parent, before the cascade removes them."""
    raw = raw_tables(spark, tables_dir)
    patients = C.clean_patients(raw["patients"])
    admissions = C.clean_admissions_unlinked(raw["admissions"])
    labs = C.clean_labs_unlinked(raw["labs"])
    rx = C.clean_prescriptions_unlinked(raw["prescriptions"])
    return A.orphan_links(patients, admissions, labs, rx)


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient and admission keys held by more than one clean row."""
    ct = _clean(spark, tables_dir)
    return A.duplicate_keys(ct.patients, ct.admissions)


def time_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw admissions discharged before they were admitted."""
    return A.time_order_violations(read_raw(spark, tables_dir, "hosp_admissions"))


# --------------------------------------------------------------------------- totals and counts
def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.source_totals(ct.patients, ct.admissions, ct.labs, ct.prescriptions)


def approx_source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.approx_source_totals(ct.patients, ct.admissions, ct.labs, ct.prescriptions)


def store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.store_totals(_store(spark, tables_dir), _registry(spark, tables_dir), ct.patients)


def admissions_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.admissions_per_patient(_clean(spark, tables_dir).admissions)


def events_per_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.events_per_admission(ct.labs, ct.prescriptions)


def first_children_per_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.first_children(ct.labs, ct.prescriptions, 3)


def lab_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lab_value_percentiles(_clean(spark, tables_dir).labs)


# --------------------------------------------------------------------------- documents
def build_compositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One encounter document (JSON text) per clean admission, with child counts."""
    ct = _clean(spark, tables_dir)
    docs = D.build_compositions(ct.admissions, ct.labs, ct.prescriptions)
    return docs.select("admission_id", "patient_id",
                       D.composition_json("document").alias("composition"), "n_labs", "n_meds")


def encounter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return A.encounter_summary(ct.admissions, ct.labs, ct.prescriptions)


def lab_conclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    labs = _clean(spark, tables_dir).labs
    return labs.select("admission_id", "lab_item_id", "observation_time",
                       lab_test_name("lab_item_id").alias("test_name"),
                       lab_conclusion("valuenum", "value", "unit", "ref_range_lower",
                                      "ref_range_upper", "flag").alias("conclusion"))


def medication_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rx = _clean(spark, tables_dir).prescriptions
    return rx.select("admission_id", "drug", "med_start_time",
                     _directions("dose_value", "dose_unit", "route", "doses_per_24_hrs")
                     .alias("directions"),
                     medication_timing("doses_per_24_hrs").alias("timing"))


def nest_admissions_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.nest_admissions(_clean(spark, tables_dir).admissions)


# --------------------------------------------------------------------------- registry and load
def attach_ehr_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    out = J.attach_ehr_id(ct.admissions, ct.patients, _registry(spark, tables_dir))
    return out.select("admission_id", "patient_id", "ehr_id")


def skip_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return J.skip_loaded(ct.admissions, st.loaded_admission_ids(_store(spark, tables_dir)))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return A.load_summary(ct.admissions, ct.labs, ct.prescriptions,
                          _registry(spark, tables_dir), _store(spark, tables_dir))


def assign_ehr_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every new clean patient (append only) and return the registry after the run."""
    registry, _ = _writable(spark, tables_dir)
    jobs.register_patients(spark, _clean(spark, tables_dir).patients, registry)
    return registry.read(spark)


def load_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a document per new clean admission; receipts of this run."""
    registry, store = _writable(spark, tables_dir)
    return jobs.load_incremental(spark, _clean(spark, tables_dir), registry, store)


def refresh_outdated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a new version of each document that no longer matches its admission; what changed in each."""
    _, store = _writable(spark, tables_dir)
    return jobs.refresh_documents(spark, _clean_written(spark, tables_dir), store)


def recover_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a lost registry from the stored documents; every pair found and whether it was restored."""
    run = fresh_dir(spark, "recovery")
    store = st.DocumentStore(snapshot=table_path(tables_dir, "ehr_compositions"))
    return jobs.recover_registry(spark, store, _clean(spark, tables_dir).admissions,
                                 st.Registry(appended=f"{run}/registry"), f"{run}/conflicts")


def account_for_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set faulty raw rows aside, load the rest, and count the rows of each table by what became of them."""
    registry, store = _writable(spark, tables_dir)
    return jobs.load_sound_rows(spark, raw_tables(spark, tables_dir), registry, store, fresh_dir(spark, "set-aside"))


def restore_tables_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lab and order tables rebuilt from the latest stored document of each admission."""
    return jobs.restore_tables(spark, _store(spark, tables_dir), _registry(spark, tables_dir), fresh_dir(spark, "restored"))


def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each discharge with the patient's next stay, and whether it began within 30 days."""
    return O.readmissions(_clean(spark, tables_dir).admissions)


def lab_change_after_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results before and after the start of each drug, over all admissions."""
    ct = _clean(spark, tables_dir)
    return O.lab_change_after_drug(ct.labs, ct.prescriptions)


def patient_lab_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest value of each lab item per patient, over all stored encounters."""
    return A.patient_lab_history(_store(spark, tables_dir), _registry(spark, tables_dir),
                                 _clean(spark, tables_dir).patients)


def standardize_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: clean, gate, load, reconcile; stops at a failed gate."""
    registry, store = _writable(spark, tables_dir)
    return jobs.standardize(spark, raw_tables(spark, tables_dir), registry, store,
                            fresh_dir(spark, "clean"))


def registry_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return A.registry_gaps(ct.patients, ct.admissions, _registry(spark, tables_dir))


def stale_registry_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return A.stale_registry_entries(_registry(spark, tables_dir), ct.patients,
                                    _store(spark, tables_dir))


def resolve_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    docs = st.template_documents(_store(spark, tables_dir))
    return J.resolve_patient(docs, _registry(spark, tables_dir), ct.patients)


# --------------------------------------------------------------------------- store read-back
def loaded_admission_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.loaded_admission_ids(_store(spark, tables_dir))


def scan_compositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.scan_compositions(_store(spark, tables_dir))


def empty_compositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.empty_compositions(_store(spark, tables_dir))


def store_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_duplicate_documents(_store(spark, tables_dir))


def orphan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return A.orphan_documents(_store(spark, tables_dir), _registry(spark, tables_dir),
                              ct.admissions)


# --------------------------------------------------------------------------- conformance
def conformance_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    constraints = spark.read.schema(RAW_SCHEMAS["template_constraints"]).parquet(
        table_path(tables_dir, "template_constraints"))
    return K.conformance_violations(_store(spark, tables_dir), constraints)


def missing_mandatory_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.missing_mandatory_nodes(_store(spark, tables_dir))


# --------------------------------------------------------------------------- reconciliation
def shared_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shared_admissions(_clean(spark, tables_dir).admissions, _store(spark, tables_dir))


def sample_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared = shared_admissions(spark, tables_dir)
    return R.sample_admissions(shared, k=10, seed=42)


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.reconcile_totals(
        R.source_totals(ct.patients, ct.admissions, ct.labs, ct.prescriptions),
        R.store_totals(_store(spark, tables_dir), _registry(spark, tables_dir), ct.patients))


def reconcile_patient_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.reconcile_patient_admissions(ct.admissions, _store(spark, tables_dir),
                                          _registry(spark, tables_dir), ct.patients)


def reconcile_lab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reconcile_lab_counts(_clean(spark, tables_dir).labs, _store(spark, tables_dir))


def reconcile_medication_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reconcile_medication_counts(_clean(spark, tables_dir).prescriptions,
                                         _store(spark, tables_dir))


def reconcile_admit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reconcile_admit_times(_clean(spark, tables_dir).admissions, _store(spark, tables_dir))


def unexpected_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.unexpected_children(ct.admissions, ct.labs, ct.prescriptions,
                                 _store(spark, tables_dir))


def reconcile_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.reconcile_values(ct.admissions, ct.labs, ct.prescriptions, _store(spark, tables_dir))


def strict_lab_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.strict_lab_value_check(ct.admissions, ct.labs, _store(spark, tables_dir))


def medication_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.medication_mismatches(ct.admissions, ct.prescriptions, _store(spark, tables_dir))


def audit_source_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ct = _clean(spark, tables_dir)
    return R.audit_source_anomalies(ct.patients, ct.admissions, ct.prescriptions)


def reconcile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-row reconciliation of the store and registry in ``tables_dir``."""
    registry, store = _writable(spark, tables_dir)
    return jobs.reconcile_saved(spark, _clean_written(spark, tables_dir), registry, store)


# --------------------------------------------------------------------------- streaming
def daily_lab_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results and admissions per filing day, from lab events read as a stream."""
    from clinispark.streaming.jobs import daily_lab_arrivals as run
    return run(spark, table_path(tables_dir, "hosp_labevents"), fresh_dir(spark, "daily-labs"))


def late_lab_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results filed after their admission's document was stored (lab events as a stream)."""
    from clinispark.streaming.jobs import late_lab_results as run
    return run(spark, table_path(tables_dir, "hosp_labevents"), _store(spark, tables_dir),
               fresh_dir(spark, "late-labs"))


def streaming_load_completed_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous load of completed admissions; receipts of the documents it stored."""
    from clinispark.streaming.jobs import load_completed_admissions as run
    registry, store = _writable(spark, tables_dir)
    return run(spark, table_path(tables_dir, "hosp_admissions"), lambda: raw_tables(spark, tables_dir),
               registry, store, fresh_dir(spark, "stream-load"))


# --------------------------------------------------------------------------- remote server
#: Base address used by the dry-run queries; nothing is sent there.
DRY_RUN_ENDPOINT = "https://ehr.invalid/rest/openehr/v1"


def lab_items_per_admission_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admission and chart day: results, distinct items, and results filed again under a new id."""
    raw = raw_tables(spark, tables_dir)
    admissions = C.clean_admissions(raw["admissions"], C.clean_patients(raw["patients"]))
    return A.lab_items_per_day(C.clean_labs(raw["labs"], admissions), C.lab_filings(raw["labs"], admissions))


def load_receipts_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a load, then per patient: documents committed, admissions skipped, labs and orders loaded."""
    registry, store = _writable(spark, tables_dir)
    ct = _clean_written(spark, tables_dir)
    receipts = jobs.load_incremental(spark, ct, registry, store)
    return A.receipts_per_patient(ct.admissions, receipts, registry.read(spark))


#: Values that analysts read most often, by archetype path.
COMMON_PATHS = {
    "episode_id": f"content[{EPISODE_ARCHETYPE}]/data[at0001]/items[at0014]/value/id",
    "lab_conclusion": f"content[{LAB_ARCHETYPE}]/data[at0001]/events[at0002]/data[at0003]/items[at0057]/value/value",
    "order_start": f"content[{MEDICATION_ARCHETYPE}]/activities[at0001]/description[at0002]/items[at0113]"
                   "/items[at0012]/value/value",
}


def document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean admission: lab events, orders and JSON bytes of its encounter document.

    A load sends and stores each document whole, so admissions whose document
    is very large are worth finding before a load; the largest come first.
    """
    ct = _clean(spark, tables_dir)
    docs = D.build_compositions(ct.admissions, ct.labs, ct.prescriptions)
    return docs.select("admission_id", "patient_id", "n_labs", "n_meds",
                       F.octet_length(D.composition_json("document")).cast("long")
                       .alias("json_bytes"))
