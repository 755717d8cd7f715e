"""Registry and incremental load: write-once, idempotent, resumable."""

import pytest
from pyspark.sql import functions as F

from clinispark.operators.reconcile import reconcile
from clinispark.operators.registry import assign_ehr_ids
from clinispark.plans import jobs
from clinispark.plans.tables import clean_tables
from clinispark.sources.store import DocumentStore, Registry, loaded_admission_ids


@pytest.fixture(scope="module")
def clean(spark, sf001):
    ct = clean_tables(spark, sf001)
    return jobs.CleanTables(*(df.cache() for df in ct.as_dict().values()))


def fresh_state(sf001, scratch, with_snapshot=True):
    registry = Registry(snapshot=f"{sf001}/ehr_registry.parquet" if with_snapshot else None,
                        appended=f"{scratch}/registry")
    store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet" if with_snapshot else None,
                          appended=f"{scratch}/store")
    return registry, store


def test_registry_is_write_once_and_deterministic(spark, clean, sf001, scratch):
    registry, _ = fresh_state(sf001, scratch)
    before = {r.patient_id: r.ehr_id for r in registry.read(spark).collect()}
    added = jobs.register_patients(spark, clean.patients, registry)
    after = {r.patient_id: r.ehr_id for r in registry.read(spark).collect()}
    assert added > 0 and len(after) == len(before) + added
    assert all(after[p] == e for p, e in before.items())
    assert len(set(after.values())) == len(after)
    assert jobs.register_patients(spark, clean.patients, registry) == 0
    expected = {r.patient_id: r.ehr_id for r in assign_ehr_ids(
        clean.patients, Registry(snapshot=f"{sf001}/ehr_registry.parquet").read(spark)).collect()}
    assert expected == after
    patients = {r.patient_id for r in clean.patients.where("patient_id is not null").collect()}
    assert patients <= set(after)


def test_second_load_adds_nothing(spark, clean, sf001, scratch):
    registry, store = fresh_state(sf001, scratch)
    stored_before = {r.admission_id for r in loaded_admission_ids(store.read(spark)).collect()}
    receipts = jobs.load_incremental(spark, clean, registry, store).collect()
    ids = [r.admission_id for r in receipts]
    assert ids and len(ids) == len(set(ids))
    assert not set(ids) & stored_before
    listed = {r.admission_id for r in clean.admissions.join(
        clean.patients.select("patient_id"), "patient_id", "left_semi").collect()}
    assert set(ids) == listed - stored_before
    assert all(r.composition_id.endswith("::clinispark.local::1") for r in receipts)
    n_docs = store.read(spark).count()
    assert jobs.load_incremental(spark, clean, registry, store).count() == 0
    assert store.read(spark).count() == n_docs


def test_rerun_after_stop_stores_only_missing(spark, clean, sf001, scratch):
    registry, store = fresh_state(sf001, scratch, with_snapshot=False)
    jobs.register_patients(spark, clean.patients, registry)
    # Simulate a load that stopped after storing part of its documents.
    candidates = jobs.load_candidates(clean, store.read(spark), registry.read(spark))
    partial = jobs.new_documents(clean, candidates).where(F.col("admission_id") % 2 == 0)
    n_partial = partial.count()
    store.append(partial.select("composition_id", "ehr_id", "template_id",
                                F.col("admission_id_text").alias("admission_id"), "committed_at",
                                "composition"))
    receipts = jobs.load_incremental(spark, clean, registry, store)
    total = store.read(spark)
    assert receipts.count() == candidates.count() - n_partial
    assert total.count() == total.select("admission_id").distinct().count()


def test_reconcile_passes_after_loading_into_empty_store(spark, clean, sf001, scratch):
    registry, store = fresh_state(sf001, scratch, with_snapshot=False)
    jobs.load_incremental(spark, clean, registry, store)
    report = {r.seq: r for r in reconcile(clean.patients, clean.admissions, clean.labs,
                                          clean.prescriptions, store.read(spark),
                                          registry.read(spark), k=None).collect()}
    assert [report[s].status for s in (1, 2, 3, 4)] == ["PASS"] * 4
    # Repeated admission ids keep only their first row's children once, so counts can
    # differ only where an admission id repeats in the clean source.
    assert report[8].status == "PASS"
    assert report[12].status == "PASS"
