"""Documents built from clean rows, read back through the extractors."""

import json

import pytest
from pyspark.sql import functions as F

from clinispark.operators import compose as D
from clinispark.operators import conformance as K
from clinispark.operators.reconcile import empty_compositions
from clinispark.schemas import RAW_SCHEMAS
from clinispark.sources.store import scan_compositions
from tests.helpers import raw_frame
from clinispark.operators import cleaning as C


@pytest.fixture(scope="module")
def clean(spark):
    # Made-up source rows for two admissions; the second has no labs and no orders.
    pats = C.clean_patients(raw_frame(spark, "hosp_patients", [
        {"subject_id": 1, "gender": "F", "anchor_age": 50}]))
    adm = C.clean_admissions(raw_frame(spark, "hosp_admissions", [
        {"subject_id": 1, "hadm_id": 10, "admittime": "2150-01-01 10:00:00",
         "dischtime": "2150-01-03 09:30:00", "admission_type": "URGENT",
         "admission_location": "EMERGENCY ROOM", "discharge_location": "HOME"},
        {"subject_id": 1, "hadm_id": 11, "admittime": "2150-02-01 10:00:00", "dischtime": None,
         "admission_type": "", "admission_location": None},
    ]), pats)
    labs = C.clean_labs(raw_frame(spark, "hosp_labevents", [
        {"subject_id": 1, "hadm_id": "10", "itemid": 51, "charttime": "2150-01-01 12:00:00",
         "valuenum": "1.5", "valueuom": "mg", "ref_range_lower": 1.0, "ref_range_upper": 2.0,
         "flag": "abnormal"},
        {"subject_id": 1, "hadm_id": "10", "itemid": 52, "charttime": None, "valuenum": "x",
         "value": "POS"},
        {"subject_id": 1, "hadm_id": "10", "itemid": 50, "charttime": "2150-01-01 11:00:00",
         "valuenum": "7"},
    ]), adm)
    rx = C.clean_prescriptions(raw_frame(spark, "hosp_prescriptions", [
        {"subject_id": 1, "hadm_id": 10, "drug": "Heparin", "dose_val_rx": "5000",
         "dose_unit_rx": "UNIT", "route": "SC", "doses_per_24_hrs": 2.0,
         "starttime": "2150-01-01 12:00:00", "stoptime": "2150-01-02 12:00:00"},
        {"subject_id": 1, "hadm_id": 10, "drug": "Water", "dose_val_rx": "1"},
    ]), adm)
    return adm, labs, rx


@pytest.fixture(scope="module")
def store(spark, clean):
    adm, labs, rx = clean
    docs = D.build_compositions(adm, labs, rx)
    rows = docs.select(
        F.concat(F.lit("doc-"), F.col("admission_id").cast("string")).alias("composition_id"),
        F.lit("ehr-1").alias("ehr_id"), F.lit("Inpatient_Encounter").alias("template_id"),
        F.col("admission_id").cast("string").alias("admission_id"),
        F.lit(None).cast("timestamp_ntz").alias("committed_at"),
        D.composition_json("document").alias("composition"))
    return rows.cache()


def test_document_shape_and_key_order(store):
    doc = json.loads(store.where("admission_id = '10'").first().composition)
    assert list(doc) == ["_type", "name", "archetype_details", "language", "territory",
                         "category", "composer", "context", "archetype_node_id", "content"]
    assert doc["context"]["end_time"]["value"] == "2150-01-03T09:30:00"
    assert [e["_type"] for e in doc["content"]] == ["ADMIN_ENTRY", "OBSERVATION", "INSTRUCTION"]
    episode = doc["content"][0]
    assert list(episode) == ["_type", "name", "archetype_details", "language", "encoding",
                             "subject", "provider", "data", "archetype_node_id"]
    assert [i["archetype_node_id"] for i in episode["data"]["items"]] == [
        "at0014", "at0004", "at0008", "at0007", "at0002", "at0003"]
    assert episode["data"]["items"][0]["value"] == {"_type": "DV_IDENTIFIER", "id": "10"}
    obs = doc["content"][1]
    assert "_type" not in obs["data"]
    events = obs["data"]["events"]
    assert [e["data"]["items"][0]["value"]["value"] for e in events] == [
        "Lab Item 51", "Lab Item 52", "Lab Item 50"]
    assert events[0]["data"]["items"][1]["value"]["value"] == \
        "1.5 mg | ref: 1.0–2.0 mg | flag: abnormal"
    assert "value" not in events[1]["time"]
    act = doc["content"][2]["activities"][0]
    assert act["timing"] == {"_type": "DV_PARSABLE", "value": "2.0 dose(s) per 24h",
                             "formalism": "timing"}
    assert [i["archetype_node_id"] for i in act["description"]["items"]] == [
        "at0070", "at0091", "at0009", "at0113"]
    second = doc["content"][2]["activities"][1]
    assert second["timing"]["value"] == "R1"
    assert [i["archetype_node_id"] for i in second["description"]["items"]] == ["at0070", "at0009"]


def test_admission_without_children_has_episode_only(store):
    doc = json.loads(store.where("admission_id = '11'").first().composition)
    assert [e["_type"] for e in doc["content"]] == ["ADMIN_ENTRY"]
    assert doc["context"]["end_time"]["value"] == doc["context"]["start_time"]["value"]
    nodes = [i["archetype_node_id"] for i in doc["content"][0]["data"]["items"]]
    assert nodes == ["at0014", "at0004"]


def test_built_documents_conform_except_missing_time(spark, store, sf001):
    constraints = spark.read.schema(RAW_SCHEMAS["template_constraints"]).parquet(
        f"{sf001}/template_constraints.parquet")
    found = {(r.rule, r.node_id) for r in K.conformance_violations(store, constraints).collect()}
    # The lab without a chart time is the only departure from the template.
    assert found == {("null_value", "time")}
    missing = K.missing_mandatory_nodes(store).collect()
    assert [(m.node, m.n_found, m.child_pos) for m in missing] == [("time", 0, 1)]
    assert empty_compositions(store).count() == 0


def test_conformance_finds_damaged_documents(spark, store, sf001):
    constraints = spark.read.schema(RAW_SCHEMAS["template_constraints"]).parquet(
        f"{sf001}/template_constraints.parquet")
    # Deliberately damaged copies: wrong category code, a duplicated test name, empty content.
    damaged = store.where("admission_id = '10'").select(
        F.lit("bad-1").alias("composition_id"), "ehr_id", "template_id", "admission_id",
        "committed_at",
        F.regexp_replace(F.regexp_replace("composition", '"code_string":"433"', '"code_string":"999"'),
                         '"archetype_node_id":"at0005"},', '"archetype_node_id":"at0005"},'
                         '{"_type":"ELEMENT","name":{"_type":"DV_TEXT","value":"Test name"},'
                         '"value":{"_type":"DV_TEXT","value":"x"},"archetype_node_id":"at0005"},')
        .alias("composition")).unionByName(store.where("admission_id = '11'").select(
            F.lit("bad-2").alias("composition_id"), "ehr_id", "template_id", "admission_id",
            "committed_at", F.lit('{"_type":"COMPOSITION","content":[]}').alias("composition")))
    found = {(r.composition_id, r.rule, r.node_id)
             for r in K.conformance_violations(damaged, constraints).collect()}
    assert ("bad-1", "wrong_code", "category") in found
    assert ("bad-1", "too_many", "at0005") in found
    assert ("bad-2", "too_few", "content") in found
    missing = {(m.composition_id, m.node, m.n_found) for m in K.missing_mandatory_nodes(damaged).collect()}
    assert ("bad-1", "at0005", 3) in missing or ("bad-1", "at0005", 2) in missing
    assert {r.composition_id for r in empty_compositions(damaged).collect()} == {"bad-2"}


def test_conformance_finds_absent_parts(spark, store, sf001):
    constraints = spark.read.schema(RAW_SCHEMAS["template_constraints"]).parquet(
        f"{sf001}/template_constraints.parquet")
    good = json.loads(store.where("admission_id = '10'").first().composition)
    lab, order = (next(i for i, e in enumerate(good["content"]) if e["_type"] == kind)
                  for kind in ("OBSERVATION", "INSTRUCTION"))

    def damaged(change):
        document = json.loads(json.dumps(good))
        change(document["content"])
        return json.dumps(document)

    # Deliberately damaged copies of one document, each without a part that the template demands.
    copies = {
        "no activities": damaged(lambda c: c[order].pop("activities")),
        "no data": damaged(lambda c: c[lab].pop("data")),
        "no description": damaged(lambda c: c[order]["activities"][0].pop("description")),
        "no JSON": "{",
    }
    rows = spark.createDataFrame([(k, "Inpatient_Encounter", v) for k, v in copies.items()],
                                 "composition_id string, template_id string, composition string")
    found = {(r.composition_id, r.rule, r.parent_node, r.node_id)
             for r in K.conformance_violations(rows, constraints).collect() if r.rule != "null_value"}
    assert found == {("no activities", "too_few", "activities", "at0001"), ("no data", "too_few", "at0001", "at0002"),
                     ("no description", "too_few", "at0002", "at0070"), ("no JSON", "unreadable", "/", None)}


def test_nesting_follows_source_order(spark, clean):
    adm, _, _ = clean
    nested = D.nest_admissions(adm).collect()
    assert [(r.patient_id, r.n_admissions, r.admission_ids) for r in nested] == [(1, 2, [10, 11])]
