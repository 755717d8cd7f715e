"""Streaming jobs against brute-force batch answers over the same tables."""

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinispark.functions import normalize_id
from clinispark.operators.compose import first_per_key
from clinispark.plans import jobs
from clinispark.plans.tables import clean_tables, raw_tables
from clinispark.sources.store import DocumentStore, Registry
from clinispark.streaming import jobs as S
from tests.helpers import raw_frame


def test_daily_lab_arrivals_matches_batch(spark, sf001, scratch):
    path = f"{sf001}/hosp_labevents.parquet"
    got = {(r.day, r.n_results, r.n_admissions)
           for r in S.daily_lab_arrivals(spark, path, scratch).collect()}
    pdf = spark.read.parquet(path).select(
        "labevent_id", normalize_id("hadm_id").alias("adm"),
        F.to_date("storetime").alias("day")).toPandas()
    pdf = pdf.drop_duplicates("labevent_id")
    expected = {(day, len(g), g["adm"].dropna().nunique()) for day, g in pdf.groupby("day")}
    assert got == expected


def test_late_lab_results_matches_batch(spark, sf001, scratch):
    path = f"{sf001}/hosp_labevents.parquet"
    store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet").read(spark)
    got = sorted(tuple(r) for r in S.late_lab_results(spark, path, store, scratch).collect())
    labs = spark.read.parquet(path).select(
        "labevent_id", normalize_id("hadm_id").alias("admission_id"),
        F.col("storetime").cast("timestamp_ntz").alias("storetime")).toPandas()
    docs = store.where("template_id = 'Inpatient_Encounter'").select(
        normalize_id("admission_id").alias("admission_id"), "committed_at").toPandas()
    first = docs.dropna().groupby("admission_id", as_index=False)["committed_at"].min()
    merged = labs.dropna(subset=["admission_id"]).merge(first, on="admission_id")
    late = merged[merged.storetime > merged.committed_at].drop_duplicates("labevent_id")
    expected = sorted((int(r.labevent_id), int(r.admission_id), r.storetime.to_pydatetime(),
                       r.committed_at.to_pydatetime()) for r in late.itertuples())
    assert got == expected and got


def test_streaming_load_equals_batch_load_of_completed(spark, sf001, scratch):
    ct = clean_tables(spark, sf001)
    registry = Registry(snapshot=f"{sf001}/ehr_registry.parquet", appended=f"{scratch}/sreg")
    store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet", appended=f"{scratch}/sdoc")
    receipts = S.load_completed_admissions(
        spark, f"{sf001}/hosp_admissions.parquet", lambda: raw_tables(spark, sf001), registry, store, f"{scratch}/work",
        max_files_per_trigger=1)
    got = {(r.admission_id, r.patient_id, r.n_labs, r.n_meds) for r in receipts.collect()}

    b_registry = Registry(snapshot=f"{sf001}/ehr_registry.parquet", appended=f"{scratch}/breg")
    b_store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet",
                            appended=f"{scratch}/bdoc")
    batch = jobs.load_incremental(spark, ct, b_registry, b_store)
    firsts = pd.DataFrame([r.asDict() for r in ct.admissions.select(
        "admission_id", "discharge_time", "_ord").collect()])
    firsts = firsts.sort_values("_ord").drop_duplicates("admission_id")
    completed = set(firsts[firsts.discharge_time.notna()].admission_id)
    expected = {(r.admission_id, r.patient_id, r.n_labs, r.n_meds) for r in batch.collect()
                if r.admission_id in completed}
    assert got == expected and got

    # A restart over the same input and checkpoint stores nothing twice.
    again = S.load_completed_admissions(
        spark, f"{sf001}/hosp_admissions.parquet", lambda: raw_tables(spark, sf001), registry, store, f"{scratch}/work")
    assert again.count() == len(got)
    appended = DocumentStore(appended=store.appended).read(spark)
    assert appended.count() == appended.select("admission_id").distinct().count()


def _one_file_per_batch(path, folder, parts=4):
    """A table in its own row order, cut into files with the last rows delivered again in one more."""
    rows = pq.read_table(path)
    os.makedirs(folder)
    size = len(rows) // parts + 1
    chunks = [rows.slice(i * size, size) for i in range(parts)] + [rows.slice(len(rows) - 50)]
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i * 10,) * 2)
    return folder


def test_lab_streams_across_batches_give_the_batch_answer(spark, sf001, scratch):
    path = f"{sf001}/hosp_labevents.parquet"
    folder = _one_file_per_batch(path, f"{scratch}/labs")
    store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet").read(spark)
    for run in (lambda p, d, n: S.daily_lab_arrivals(spark, p, d, n),
                lambda p, d, n: S.late_lab_results(spark, p, store, d, n)):
        whole = sorted(map(tuple, run(path, f"{scratch}/{id(run)}-whole", None).collect()))
        assert sorted(map(tuple, run(folder, f"{scratch}/{id(run)}-parts", 1).collect())) == whole and whole


def test_streaming_load_on_odd_rows_across_batches(spark, odd_dir, scratch):
    clean, _ = jobs.clean_stage(spark, raw_tables(spark, odd_dir), f"{scratch}/clean")
    folder = _one_file_per_batch(f"{odd_dir}/hosp_admissions.parquet", f"{scratch}/admissions", 2)
    ends = {}
    for name in ("stream", "batch"):
        registry = Registry(snapshot=f"{odd_dir}/ehr_registry.parquet", appended=f"{scratch}/{name}-registry")
        store = DocumentStore(snapshot=f"{odd_dir}/ehr_compositions.parquet", appended=f"{scratch}/{name}-documents")
        if name == "stream":
            ends[name] = S.load_completed_admissions(spark, folder, lambda: raw_tables(spark, odd_dir), registry, store,
                                                     f"{scratch}/work", 1)
        else:
            first = first_per_key(clean.admissions, "admission_id").where("discharge_time is not null")
            ends[name] = jobs.load_incremental(spark, clean, registry, store).join(first, "admission_id", "left_semi")
    got, expected = (sorted((r.admission_id, r.patient_id, r.n_labs, r.n_meds) for r in ends[n].collect())
                     for n in ("stream", "batch"))
    assert got == expected and got


def test_files_that_arrive_after_the_start_are_loaded(spark, scratch):
    """A stay waits for its patient; a stay that arrives between two runs is loaded by the second."""
    patient = {"subject_id": 1, "gender": "F", "anchor_age": 50}
    stay = {"admittime": "2150-01-01 00:00:00", "dischtime": "2150-01-02 00:00:00"}
    stays = [{"subject_id": p, "hadm_id": a, **stay} for p, a in ((1, 10), (2, 20), (2, 20), (1, 30), (1, 40))]
    stays[3]["dischtime"] = None  # still in hospital
    patients = [patient]

    def others():
        return {"patients": raw_frame(spark, "hosp_patients", patients), "labs": raw_frame(spark, "hosp_labevents", []),
                "prescriptions": raw_frame(spark, "hosp_prescriptions", [])}

    def deliver(rows):
        raw_frame(spark, "hosp_admissions", rows).drop("_ord").coalesce(1).write.mode("append").parquet(f"{scratch}/admissions")

    state = Registry(appended=f"{scratch}/registry"), DocumentStore(appended=f"{scratch}/store")
    loaded = []
    for rows, more in ((stays[:2], []), (stays[2:4], []), (stays[4:], [patient | {"subject_id": 2}])):
        deliver(rows)
        patients += more
        receipts = S.load_completed_admissions(spark, f"{scratch}/admissions", others, *state, f"{scratch}/work")
        loaded.append(sorted((r.admission_id, r.patient_id) for r in receipts.collect()))
    assert loaded == [[(10, 1)], [(10, 1)], [(10, 1), (20, 2), (40, 1)]]
