"""Upkeep of a saved store: outdated documents, a lost registry, damaged files, results over all encounters."""

import json

import pytest
from pyspark.sql import functions as F

from clinispark.functions import normalize_id
from clinispark.operators.audit import patient_lab_history
from clinispark.operators.versions import next_version_id
from clinispark.plans import jobs
from clinispark.plans.tables import CleanTables
from clinispark.schemas import CLEAN_SCHEMAS, ORD
from clinispark.sources.store import DocumentStore, Registry

STORED = "composition_id string, ehr_id string, template_id string, admission_id string, committed_at timestamp_ntz, composition string"


def table(spark, name, rows):
    """A clean table from dicts; absent columns are null, times are text."""
    fields = CLEAN_SCHEMAS[name].fields
    text = spark.createDataFrame([tuple(None if r.get(f.name) is None else str(r[f.name]) for f in fields) + (i,)
                                  for i, r in enumerate(rows)], ", ".join(f"{f.name} string" for f in fields) + f", {ORD} long")
    return text.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields), ORD)


def lab(admission, item, number, hour=1, **more):
    return {"patient_id": 1, "admission_id": admission, "lab_item_id": item, "valuenum": number,
            "observation_time": f"2150-01-01 {hour:02}:00:00", **more}


def clean_tables(spark, labs, admissions=None):
    stays = admissions or [{"patient_id": 1, "admission_id": a, "admit_time": "2150-01-01 00:00:00",
                            "discharge_time": "2150-01-02 00:00:00", "admission_type": "URGENT"} for a in (10, 11, 12)]
    orders = [{"patient_id": 1, "admission_id": 10, "drug": "X", "dose_value": 1.0}]
    return CleanTables(table(spark, "patients", [{"patient_id": 1, "gender": "F", "age": 50}]),
                       table(spark, "admissions", stays), table(spark, "labs", labs), table(spark, "prescriptions", orders))


def test_outdated_documents_get_a_new_version_once(spark, scratch):
    registry, store = Registry(appended=f"{scratch}/registry"), DocumentStore(appended=f"{scratch}/store")
    labs = [lab(10, 5, 7.0, unit="mg"), lab(10, 5, 7.0, unit="mg"), lab(11, 6, 1.5)]
    jobs.load_incremental(spark, clean_tables(spark, labs), registry, store)
    assert jobs.refresh_documents(spark, clean_tables(spark, labs[::-1]), store).count() == 0
    before = {r.composition_id: r.composition for r in store.read(spark).collect()}

    stays = [{"patient_id": 1, "admission_id": a, "admit_time": "2150-01-01 00:00:00", "admission_type": "URGENT",
              "discharge_time": f"2150-01-0{2 + (a == 12)} 00:00:00"} for a in (10, 11, 12)]
    changed = clean_tables(spark, [labs[0], lab(10, 5, 7.0, 2, unit="mg"), lab(11, 6, 1.5), lab(11, 6, 1.5)], stays)
    found = {r.admission_id: r for r in jobs.refresh_documents(spark, changed, store).collect()}
    counts = {a: (r.stay_changed, r.labs_added, r.labs_removed, r.orders_added, r.orders_removed) for a, r in found.items()}
    assert counts == {10: (False, 1, 1, 0, 0), 11: (False, 1, 0, 0, 0), 12: (True, 0, 0, 0, 0)}
    assert all(r.previous_id.endswith("::1") and r.composition_id == r.previous_id[:-1] + "2" for r in found.values())

    rows = store.read(spark).collect()
    assert len(rows) == 6 and all(before[r.composition_id] == r.composition for r in rows if r.composition_id in before)
    committed = {r.composition_id: (r.committed_at, r.ehr_id) for r in rows}
    for r in found.values():
        assert committed[r.composition_id][0] > committed[r.previous_id][0]
        assert committed[r.composition_id][1] == committed[r.previous_id][1]
    assert jobs.refresh_documents(spark, changed, store).count() == 0


def test_next_version_ids(spark):
    ids = {"a::b::1": "a::b::2", "a::b::99": "a::b::100", "a::b": "a::b::2", "a": "a::2", "a::b::x1": "a::b::x1::2"}
    rows = spark.createDataFrame([(k,) for k in ids], "id string").select("id", next_version_id(F.col("id")).alias("next"))
    assert {r.id: r.next for r in rows.collect()} == ids


def test_recovered_registry_keeps_conflicts_apart(spark, scratch):
    docs = [("d1", "E1", "10"), ("d2", "E1", "11.0"), ("d2", "E1", "11.0"), ("d3", "E2", "20"), ("d4", "E3", "21"),
            ("d5", "E4", "30"), ("d6", "E4", "40"), ("d7", "E5", "junk"), ("d8", "E5", None), ("d9", "E6", "99")]
    (spark.createDataFrame([(d, e, "Inpatient_Encounter", a, None, "{}") for d, e, a in docs], STORED)
     .withColumn("committed_at", F.lit("2150-01-01").cast("timestamp_ntz")).write.parquet(f"{scratch}/snapshot"))
    stays = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 20), (2, 21), (3, 30), (4, 40)],
                                  "patient_id long, admission_id long")
    registry = Registry(appended=f"{scratch}/registry")
    found = jobs.recover_registry(spark, DocumentStore(snapshot=f"{scratch}/snapshot"), stays, registry, f"{scratch}/review")
    assert sorted((r.patient_id, r.ehr_id, r.n_documents, r.status) for r in found.collect()) == [
        (1, "E1", 2, "restored"), (2, "E2", 1, "conflict"), (2, "E3", 1, "conflict"),
        (3, "E4", 1, "conflict"), (4, "E4", 1, "conflict")]
    assert [(r.patient_id, r.ehr_id) for r in registry.read(spark).collect()] == [(1, "E1")]
    assert spark.read.parquet(f"{scratch}/review").count() == 4


@pytest.mark.parametrize("damage", ["absent", "damaged"])
def test_a_report_on_an_unreadable_store_fails_in_the_rows_that_need_it(spark, scratch, damage, tmp_path):
    if damage == "damaged":
        (tmp_path / "snapshot").mkdir()
        (tmp_path / "snapshot" / "part-0.parquet").write_bytes(b"PAR1 this is no table PAR1")
    store, registry = DocumentStore(snapshot=f"{scratch}/snapshot"), Registry(appended=f"{scratch}/registry")
    report = {r.seq: r for r in jobs.reconcile_saved(spark, clean_tables(spark, []), registry, store).collect()}
    assert sorted(report) == list(range(1, 13))
    assert {seq for seq, r in report.items() if r.status == "FAIL" and r.observed is None} == {1, 2, 3, 4, 5, 6, 7, 8, 12}
    assert all(report[seq].status == "PASS" for seq in (9, 10, 11))
    assert jobs.overall_status(jobs.reconcile_saved(spark, clean_tables(spark, []), registry, store)) == "FAIL"


def test_a_failed_gate_stores_nothing(spark, tmp_path):
    clean = clean_tables(spark, [lab(10, 5, None, value="high")])
    state = Registry(appended=str(tmp_path / "registry")), DocumentStore(appended=str(tmp_path / "store"))
    assert {r.stage for r in jobs.load_gated(spark, clean, *state).collect()} == {"gate"}
    assert state[0].read(spark).count() == state[1].read(spark).count() == 0


def event(item, time, conclusion):
    named = lambda label, text: {"name": {"value": label}, "value": {"value": text}}
    return {"time": {"value": time}, "data": {"items": [named("Test name", f"Lab Item {item}"), named("Conclusion", conclusion)]}}


def test_lab_history_takes_the_latest_document_of_a_stay(spark):
    docs = [("a", "E1", "10", 1, [event(5, "2150-01-01T01:00:00", "9 mg")]),
            ("b", "E1", "10.0", 2, [event(5, "2150-01-01T01:00:00Z", "1e1 mg | ref: 1.0–2.0 mg | Flag: Abnormal"),
                                    event(5, "2150-01-01T01:00:00.9", "11 mg"), event(5, "bad", "12 mg"),
                                    event(6, "2150-01-01T01:00:00", "7 | flag: abnormal"), event(6, "2150-01-01", ">8 mg")]),
            ("c", "E1", None, 1, [event(5, "2149-01-01T01:00:00+05:30", "3.5 mg")]),
            ("d", "E9", "11", 1, [event(5, "2149-01-01T01:00:00", "1 mg")])]
    archetype = "openEHR-EHR-OBSERVATION.laboratory_test_result.v1"
    store = spark.createDataFrame([(i, e, "Inpatient_Encounter", a, n, json.dumps(
        {"content": [{"archetype_node_id": archetype, "data": {"events": events}}]})) for i, e, a, n, events in docs],
        STORED.replace("timestamp_ntz", "int")).withColumn(
            "committed_at", (F.lit("2150-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.col("committed_at"))))
    registry = spark.createDataFrame([(1, "E1")], "patient_id long, ehr_id string")
    found = patient_lab_history(store, registry, spark.createDataFrame([(1,), (1,)], "patient_id long"))
    got = sorted((r.lab_item_id, r.unit, r.n_results, r.n_abnormal, str(r.first_time), r.first_value, str(r.last_time),
                  r.last_value) for r in found.collect())
    assert got == [(5, "mg", 3, 1, "2149-01-01 01:00:00", 3.5, "2150-01-01 01:00:00", 11.0),
                   (6, None, 1, 1, "2150-01-01 01:00:00", 7.0, "2150-01-01 01:00:00", 7.0)]


def test_ids_from_doubles_and_text(spark):
    rows = spark.createDataFrame([(29600294.0, "29600294.0"), (-5.9, "-5.9"), (float("nan"), "1.5E7")], "d double, t string")
    got = [tuple(r) for r in rows.select(normalize_id("d"), normalize_id("t")).collect()]
    assert got == [(29600294, 29600294), (-5, -5), (None, None)]


def merge(spark, store, stays, registry, folder):
    """Repair into ``folder``: the report, the repaired store and registry, and the removed documents."""
    repaired = DocumentStore(appended=f"{folder}/store"), Registry(appended=f"{folder}/registry")
    report = jobs.merge_second_ehrs(spark, store, stays, registry, *repaired, f"{folder}/removed")
    return {r.patient_id: tuple(r)[1:] for r in report.collect()}, *repaired, spark.read.parquet(f"{folder}/removed")


def test_second_ehrs_are_merged_once(spark, scratch):
    docs = [("d1", "E1", "10", 1), ("d2", "E2", "10.0", 2), ("d3", "E2", "11", 3),  # patient 1 with a second EHR
            ("d4", "E3", "20", 1), ("d5", "E3", "20", 1),  # one EHR, one stay stored twice
            ("d6", "E4", "30", 1), ("d7", "E4", "40", 1), ("d8", "E5", "30", 2),  # patients 3 and 4 share E4
            ("d9", "E2", "99", 9), ("d0", "E1", None, 9)]
    rows = [(d, e, "Inpatient_Encounter", a, n, f'{{"n": "{d}"}}') for d, e, a, n in docs] + [("x", "E2", "Other", "10", 5, "{}")]
    (spark.createDataFrame(rows, STORED.replace("timestamp_ntz", "int")).withColumn(
        "committed_at", F.lit("2150-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.col("committed_at")))
     .write.parquet(f"{scratch}/snapshot"))
    stays = spark.createDataFrame([(1, 10, 0), (2, 10, 1), (1, 11, 2), (2, 20, 3), (3, 30, 4), (4, 40, 5)],
                                  f"patient_id long, admission_id long, {ORD} long")
    registry = Registry(appended=f"{scratch}/registry")
    registry.append(spark.createDataFrame([(1, "E2"), (3, "E5"), (7, "E7")], "patient_id long, ehr_id string")
                    .withColumn("created_at", F.localtimestamp()))
    found, store, ids, removed = merge(spark, DocumentStore(snapshot=f"{scratch}/snapshot"), stays, registry, f"{scratch}/1")
    assert found == {1: ("merged", "E1", 2, 3, 1, 2), 2: ("single", "E3", 1, 2, 1, 0),
                     3: ("conflict", "E4", 2, 2, 0, 0), 4: ("conflict", "E4", 1, 1, 0, 0)}
    kept = {r.composition_id: (r.ehr_id, r.composition) for r in store.read(spark).collect()}
    assert {d: e for d, (e, _) in kept.items()} == {
        "d2": "E1", "d3": "E1", "d5": "E3", "d6": "E4", "d7": "E4", "d8": "E5", "d9": "E2", "d0": "E1", "x": "E2"}
    assert all(text == f'{{"n": "{d}"}}' for d, (_, text) in kept.items() if d != "x")
    assert sorted(r.composition_id for r in removed.collect()) == ["d1", "d4"]
    assert {r.patient_id: r.ehr_id for r in ids.read(spark).collect()} == {1: "E1", 2: "E3", 3: "E5", 7: "E7"}

    again, same, _, none = merge(spark, store, stays, ids, f"{scratch}/2")
    assert again[1] == ("single", "E1", 1, 2, 0, 0) and {r[4:] for r in again.values()} == {(0, 0)}
    assert {r.composition_id: (r.ehr_id, r.composition) for r in same.read(spark).collect()} == kept
    assert none.count() == 0


def test_loaded_documents_give_back_their_rows(spark, scratch):
    labs = [lab(10, 5, 7.25, unit="mg", ref_range_lower=0.00001, ref_range_upper=1e16, flag="abnormal"), lab(10, 5, -3.0, 2),
            lab(10, 6, None, 3, value="5,2 high", unit="mg", ref_range_lower=1.0, ref_range_upper=2.0),
            lab(10, 7, None, 4), lab(10, 8, None, 5, flag="low"), lab(11, 6, 1.5, 6, ref_range_lower=1.0, ref_range_upper=2.0)]
    orders = [{"patient_id": 1, "admission_id": 10, "drug": d, "dose_value": v, "dose_unit": u, "route": r, "doses_per_24_hrs": n,
               "med_start_time": f"2150-01-01 0{i}:00:00"}
              for i, (d, v, u, r, n) in enumerate([("A", 1.5, "mg", "iv", 2.0), ("B", 2.0, None, "po/ng", None),
                                                   ("C", 3.0, "ml", None, 0.5), ("D", 1e-5, None, None, None),
                                                   ("E", 4.0, "iv bag", "iv", 1.0)])]
    clean = clean_tables(spark, labs)
    clean.prescriptions = table(spark, "prescriptions", orders)
    registry, store = Registry(appended=f"{scratch}/registry"), DocumentStore(appended=f"{scratch}/store")
    jobs.load_incremental(spark, clean, registry, store)
    found = jobs.restore_tables(spark, store.read(spark), registry.read(spark), f"{scratch}/restored")
    names = {"labs": set(), "prescriptions": {"drug_type"}}
    for name, lost in names.items():
        columns = [f.name for f in CLEAN_SCHEMAS[name].fields if f.name not in lost]
        back = spark.read.parquet(f"{scratch}/restored/{name}").select(columns).collect()
        assert sorted(map(str, back)) == sorted(map(str, clean.as_dict()[name].select(columns).collect()))
    assert found.count() == len(labs) + len(orders)
