"""Queries over tables of several files give what they give over one file each."""

import os

import pyarrow.parquet as pq
import pytest

from clinispark.plans import queries as Q

TABLES = ["hosp_patients", "hosp_admissions", "hosp_labevents", "hosp_prescriptions", "ehr_registry",
          "ehr_compositions", "aql_result_sets", "template_constraints"]


@pytest.fixture(scope="module")
def parted(sf001, tmp_path_factory):
    """Every table cut into three files, in a folder with a space in its name."""
    folder = tmp_path_factory.mktemp("parted tables")
    for table in TABLES:
        rows = pq.read_table(f"{sf001}/{table}.parquet")
        os.makedirs(folder / f"{table}.parquet")
        size = len(rows) // 3 + 1
        for i in range(3):
            pq.write_table(rows.slice(i * size, size), folder / f"{table}.parquet" / f"part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [
    "clean_patients", "clean_admissions", "clean_labs", "clean_prescriptions", "orphan_rows", "first_children_per_admission",
    "encounter_summary", "nest_admissions_per_patient", "skip_loaded", "conformance_violations", "reconcile_values",
    "daily_lab_arrivals", "late_lab_results", "lab_items_per_admission_day"])
def test_same_rows_from_many_files(spark, sf001, parted, query):
    one, many = (sorted(map(str, getattr(Q, query)(spark, folder).collect())) for folder in (sf001, parted))
    assert one == many


def test_zone_of_the_session_does_not_matter(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(str, Q.daily_lab_arrivals(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0]


def test_lab_items_sum_up_to_the_encounter_summary(spark, odd_dir):
    days = Q.lab_items_per_admission_day(spark, odd_dir).groupBy("admission_id").sum("n_results", "n_refiled").collect()
    labs = {r.admission_id: r.n_labs for r in Q.encounter_summary(spark, odd_dir).collect() if r.n_labs}
    assert {r.admission_id: r[1] for r in days} == labs
    assert min(r[2] for r in days) == 0 < max(r[2] for r in days)


def test_receipts_per_patient_cover_all_admissions(spark, odd_dir):
    rows = Q.load_receipts_per_patient(spark, odd_dir).collect()
    receipts = Q.load_incremental(spark, odd_dir).collect()
    assert sum(r.n_committed for r in rows) == len(receipts) > 0
    assert sum(r.n_admissions for r in rows) == Q.clean_admissions(spark, odd_dir).count()
    assert all(r.n_committed == len(r.committed_ids) == r.n_admissions - r.n_skipped for r in rows)
    assert len(rows) == len({r.patient_id for r in rows})
