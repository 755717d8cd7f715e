"""Every raw row has one fate, and what is sound gets loaded."""

import pytest

from clinispark.plans import jobs
from clinispark.plans.tables import clean_tables, raw_tables
from clinispark.sources.store import DocumentStore, Registry
from tests.helpers import raw_frame


def state(folder, tables=None):
    snapshots = (f"{tables}/ehr_registry.parquet", f"{tables}/ehr_compositions.parquet") if tables else (None, None)
    return Registry(snapshots[0], f"{folder}/registry"), DocumentStore(snapshots[1], f"{folder}/store")


def fates(report):
    return {(r.table_name, r.fate): r.n_rows for r in report.collect()}


# Made-up raw rows, each with the fate it must get.
PATIENTS = [({"subject_id": 1, "gender": "F", "anchor_age": 50}, "loaded"), ({"subject_id": 1, "gender": "F", "anchor_age": 50}, "duplicate"),
            ({"subject_id": 1, "gender": " f", "anchor_age": 50}, "repeated_key"), ({"gender": "U", "anchor_age": 50}, "missing_field"),
            ({"subject_id": 2, "gender": "U", "anchor_age": 50}, "bad_value"), ({"subject_id": 3, "gender": "M"}, "bad_value")]
STAY = {"subject_id": 1, "hadm_id": 10, "admittime": "2150-01-02 00:00:00"}
ADMISSIONS = [(STAY | {"subject_id": 2}, "no_parent"), (STAY, "loaded"), (STAY | {"dischtime": "junk"}, "repeated_key"), (STAY, "duplicate"),
              (STAY | {"dischtime": "2150-01-01 00:00:00"}, "time_order"), (STAY | {"admittime": "junk"}, "missing_field")]
LAB = {"subject_id": 9, "hadm_id": "10.0", "itemid": 5, "valuenum": "1"}
LABS = [(LAB | {"valuenum": None}, "no_value"), (LAB, "loaded"), (LAB, "duplicate"), (LAB | {"valuenum": "abc"}, "bad_value"),
        (LAB | {"hadm_id": "11"}, "no_parent"), (LAB | {"hadm_id": "x", "valuenum": "abc"}, "missing_field")]
ORDER = {"subject_id": 1, "hadm_id": 10, "drug": "X", "dose_val_rx": "2"}
ORDERS = [(ORDER | {"drug": " "}, "missing_field"), (ORDER | {"dose_val_rx": "0", "drug": "Y"}, "bad_value"), (ORDER, "loaded"),
          (ORDER | {"stoptime": "2150-01-01"}, "time_order"), (ORDER | {"dose_val_rx": None}, "no_value"), (ORDER | {"hadm_id": -1}, "no_parent")]


def test_each_fault_has_its_reason(spark, scratch):
    made = {"patients": ("hosp_patients", PATIENTS), "admissions": ("hosp_admissions", ADMISSIONS),
            "labs": ("hosp_labevents", LABS), "prescriptions": ("hosp_prescriptions", ORDERS)}
    raw = {k: raw_frame(spark, name, [r for r, _ in rows]) for k, (name, rows) in made.items()}
    found = fates(jobs.load_sound_rows(spark, raw, *state(scratch), f"{scratch}/aside"))
    expected = {}
    for table, (_, rows) in made.items():
        for _, fate in rows:
            expected[table, fate] = expected.get((table, fate), 0) + 1
        aside = spark.read.parquet(f"{scratch}/aside/{table}")
        assert set(aside.columns) == {*raw[table].columns, "reason"} - {"_ord"}
        assert sorted(r.reason for r in aside.collect()) == sorted(fate for _, fate in rows if fate != "loaded")
    assert found == expected
    assert state(scratch)[1].read(spark).count() == 1


def test_rows_add_up_and_a_second_run_stores_nothing(spark, sf001, scratch):
    raw, clean = raw_tables(spark, sf001), clean_tables(spark, sf001)
    found = fates(jobs.load_sound_rows(spark, raw, *state(scratch, sf001), f"{scratch}/aside"))
    kept = {t: sum(found.get((t, f), 0) for f in ("loaded", "already_stored")) for t in jobs.TABLES}
    for t, rows in raw.items():
        assert sum(n for (name, _), n in found.items() if name == t) == rows.count()
    assert kept == {"patients": clean.patients.select("patient_id").dropna().distinct().count(),
                    "admissions": clean.admissions.select("admission_id").distinct().count(),
                    "labs": clean.labs.where("valuenum is not null").count(), "prescriptions": clean.prescriptions.count()}
    documents = state(scratch, sf001)[1].read(spark).count()
    again = fates(jobs.load_sound_rows(spark, raw, *state(scratch, sf001), f"{scratch}/again"))
    assert ("admissions", "loaded") not in again and state(scratch, sf001)[1].read(spark).count() == documents


def test_nothing_is_stored_if_a_table_has_no_sound_row(spark, scratch):
    raw = {"patients": raw_frame(spark, "hosp_patients", [r for r, _ in PATIENTS]), "admissions": raw_frame(spark, "hosp_admissions", []),
           "labs": raw_frame(spark, "hosp_labevents", []), "prescriptions": raw_frame(spark, "hosp_prescriptions", [])}
    with pytest.raises(ValueError, match="quality gate"):
        jobs.load_sound_rows(spark, raw, *state(scratch), f"{scratch}/aside")
    assert state(scratch)[0].read(spark).count() == state(scratch)[1].read(spark).count() == 0
