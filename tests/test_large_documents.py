"""Documents may have megabytes of text: tasks pass them on without sorting or gathering them."""

import glob
import sys

from clinispark.operators import audit, fates, restore
from clinispark.sources.store import DocumentStore
from tests.helpers import raw_frame


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def documents(spark):
    return raw_frame(spark, "ehr_compositions", [
        {"composition_id": f"c{i}", "ehr_id": "e", "template_id": t, "admission_id": str(i), "composition": "{}"}
        for i, t in enumerate(["Inpatient_Encounter", "Other", "Inpatient_Encounter"])])


def test_documents_are_stored_well_packed_and_settings_stay(spark, scratch):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store = DocumentStore(appended=f"{scratch}/store")
    store.append(documents(spark))
    files = glob.glob(f"{scratch}/store/template_id=*/*.parquet")
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert sorted(r.composition_id for r in store.read(spark).collect()) == ["c0", "c1", "c2"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_restoring_hashes_the_ids_of_documents(spark):
    registry = raw_frame(spark, "ehr_registry", [{"patient_id": 1, "ehr_id": "e"}])
    docs, owners = restore.current_documents(documents(spark), registry)
    for rows in (restore.restored_labs(docs, owners), restore.restored_orders(docs, owners)):
        assert plan(rows).count("ShuffledHashJoin") >= 2


def test_lab_history_hashes_the_ids_of_documents(spark):
    registry = raw_frame(spark, "ehr_registry", [{"patient_id": 1, "ehr_id": "e"}])
    patients = spark.createDataFrame([(1,)], "patient_id long")
    assert plan(audit.patient_lab_history(documents(spark), registry, patients)).count("ShuffledHashJoin") >= 2


def test_whole_raw_rows_are_joined_once(spark):
    raw = raw_frame(spark, "hosp_labevents", [{"subject_id": 9, "hadm_id": "10", "itemid": 5, "valuenum": "1"}])
    stays = spark.createDataFrame([(10,)], "admission_id long")
    found = fates.with_fates(raw, fates.RULES["labs"], stays, stays)
    assert plan(found).count("ShuffledHashJoin") == 1
    assert [r.fate for r in found.collect()] == ["already_stored"]
