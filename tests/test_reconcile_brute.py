"""Reconciliation queries against straightforward Python over the same tables."""

import datetime as dt
import json
import math
import os
import re

import pytest

from clinispark.plans import queries as Q
from clinispark.plans.tables import clean_tables

LAB = "openEHR-EHR-OBSERVATION.laboratory_test_result.v1"
MED = "openEHR-EHR-INSTRUCTION.medication_order.v3"
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is absent")
    return path


def _nan(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _number(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        return None
    return int(float(t)) if abs(float(t)) < 2 ** 53 else int(t.split(".")[0])


def _comparable(text):
    if text is None:
        return None
    t = text.strip().split(".")[0]
    t = re.sub(r"(\d{2}:\d{2}(:\d{2})?)(Z|[+-]\d{2}(:?\d{2})?)$", r"\1", t)
    if not ISO.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t).strftime("%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _iso(ts):
    return None if ts is None or ts != ts else ts.strftime("%Y-%m-%dT%H:%M:%S")


@pytest.fixture(scope="module")
def state(spark, folder):
    ct = clean_tables(spark, folder)
    clean = {k: [r.asDict() for r in v.collect()] for k, v in ct.as_dict().items()}
    store = [r.asDict() for r in spark.read.parquet(f"{folder}/ehr_compositions.parquet")
             .where("template_id = 'Inpatient_Encounter'").collect()]
    last = {}
    for d in store:
        n = _number(d["admission_id"])
        if n is not None and (n not in last or d["composition_id"] > last[n]["composition_id"]):
            last[n] = d
    adm_ids = {a["admission_id"] for a in clean["admissions"]}
    shared = adm_ids & set(last)
    docs = {n: json.loads(last[n]["composition"]) for n in shared}
    return clean, shared, docs


def _entry(doc, archetype):
    return next((e for e in doc.get("content") or [] if e.get("archetype_node_id") == archetype), None)


def _items_value(items, label):
    for it in items or []:
        if (it.get("name") or {}).get("value") == label:
            v = it.get("value") or {}
            return v.get("value") if v.get("value") not in (None, "") else v.get("id")
    return None


def _first_item(items, label):
    return next((it for it in items or [] if (it.get("name") or {}).get("value") == label), None)


def _events(doc):
    out = []
    for ev in ((_entry(doc, LAB) or {}).get("data") or {}).get("events") or []:
        items = (ev.get("data") or {}).get("items")
        name = ((_first_item(items, "Test name") or {}).get("value") or {}).get("value")
        last = name.split()[-1] if name and name.split() else None
        item = int(last) if last and re.fullmatch(r"-?\d+", last) else None
        conc = ((_first_item(items, "Conclusion") or {}).get("value") or {}).get("value")
        out.append((item, _comparable((ev.get("time") or {}).get("value")), conc))
    return out


def _activities(doc):
    out = []
    for ac in (_entry(doc, MED) or {}).get("activities") or []:
        items = (ac.get("description") or {}).get("items")
        drug = _items_value(items, "Medication item")
        cluster = _first_item(items, "Order details") or {}
        start = _comparable(_items_value(cluster.get("items"), "Order start date/time"))
        out.append(((drug or "").strip().lower(), start))
    return out


def _num_text(x):
    return repr(float(x))


def _expected(lab):
    if not _nan(lab["valuenum"]):
        n = _num_text(lab["valuenum"])
        return f"{n} {lab['unit']}" if lab["unit"] else n
    return lab["value"] if lab["value"] else None


def _leading(text):
    m = re.match(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)(\s|$)", text or "")
    return float(m.group(1)) if m else None


def _value_matches(expected, conclusion):
    if not conclusion or not conclusion.strip():
        return False
    e, c = expected.strip(), conclusion.strip()
    if not e or e.lower() in c.lower():
        return True
    et, ct = e.split(), c.split()
    try:
        en, cn = float(et[0]), float(ct[0])
    except (ValueError, IndexError):
        return False
    if abs(en - cn) > 1e-6:
        return False
    return len(et) < 2 or et[1].lower() in c.lower()


def _order_ok(rx, acts):
    drug = (rx["drug"] or "").strip().lower()
    start = _iso(rx["med_start_time"])
    return any(d == drug and (start is None or s is None or s == start) for d, s in acts)


def test_medication_mismatches(spark, folder, state):
    clean, shared, docs = state
    expected = set()
    for rx in clean["prescriptions"]:
        if rx["admission_id"] in shared and not _order_ok(rx, _activities(docs[rx["admission_id"]])):
            expected.add((rx["admission_id"], rx["drug"], rx["med_start_time"]))
    got = {tuple(r) for r in Q.medication_mismatches(spark, folder).collect()}
    assert got == expected


def test_strict_lab_value_check(spark, folder, state):
    clean, shared, docs = state
    counts = {}
    for lab in clean["labs"]:
        if lab["admission_id"] not in shared:
            continue
        cands = [c for i, t, c in _events(docs[lab["admission_id"]])
                 if i == lab["lab_item_id"] and t == _iso(lab["observation_time"])]
        if _nan(lab["valuenum"]):
            ok = lab["value"] is not None and any(
                c is not None and lab["value"].lower() in c.lower() for c in cands)
        else:
            ok = any(_leading(c) is not None and abs(_leading(c) - lab["valuenum"]) <= 1e-6
                     for c in cands)
        if not ok:
            key = (lab["admission_id"], lab["lab_item_id"], lab["observation_time"],
                   None if _nan(lab["valuenum"]) else lab["valuenum"])
            counts[key] = counts.get(key, 0) + 1
    got = {tuple(r)[:4]: r.n_rows for r in Q.strict_lab_value_check(spark, folder).collect()}
    assert got == counts


def test_reconcile_values(spark, folder, state):
    clean, shared, docs = state
    issues = {}
    for kind, rows in (("lab", clean["labs"]), ("medication", clean["prescriptions"])):
        by_adm = {}
        for r in sorted(rows, key=lambda r: r["_ord"]):
            if r["admission_id"] in shared:
                by_adm.setdefault(r["admission_id"], []).append(r)
        for adm, rs in by_adm.items():
            for pos, r in enumerate(rs[:3], start=1):
                if kind == "lab":
                    hit = next((c for i, t, c in _events(docs[adm])
                                if i == r["lab_item_id"] and t == _iso(r["observation_time"])), 0)
                    if hit == 0:
                        issue = "missing"
                    else:
                        exp = _expected(r)
                        issue = None if not exp or _value_matches(exp, hit) else "value_mismatch"
                else:
                    issue = None if _order_ok(r, _activities(docs[adm])) else "missing"
                if issue:
                    issues.setdefault((adm, kind), (pos, issue))
    got = {(r.admission_id, r.kind): (r.pos, r.issue)
           for r in Q.reconcile_values(spark, folder).collect()}
    assert got == issues


def test_reconcile_admit_times(spark, folder, state):
    clean, shared, docs = state
    first = {}
    for a in sorted(clean["admissions"], key=lambda r: r["_ord"]):
        first.setdefault(a["admission_id"], a)
    expected = set()
    for adm in shared:
        e = _iso(first[adm]["admit_time"])
        o = _comparable(((docs[adm].get("context") or {}).get("start_time") or {}).get("value"))
        if e != o:
            expected.add((adm, e, o))
    got = {tuple(r) for r in Q.reconcile_admit_times(spark, folder).collect()}
    assert got == expected


def test_unexpected_children(spark, folder, state):
    clean, shared, docs = state
    with_labs = {r["admission_id"] for r in clean["labs"]}
    with_meds = {r["admission_id"] for r in clean["prescriptions"]}
    expected = set()
    for adm in shared:
        if _events(docs[adm]) and adm not in with_labs:
            expected.add((adm, "lab"))
        if _activities(docs[adm]) and adm not in with_meds:
            expected.add((adm, "medication"))
    got = {tuple(r) for r in Q.unexpected_children(spark, folder).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def all_docs(spark, folder):
    rows = spark.read.parquet(f"{folder}/ehr_compositions.parquet").collect()
    return [(r.composition_id, r.ehr_id, r.template_id, r.admission_id, json.loads(r.composition))
            for r in rows]


def test_missing_mandatory_nodes(spark, folder, all_docs):
    expected = set()
    for cid, _, tpl, _, doc in all_docs:
        if tpl != "Inpatient_Encounter":
            continue
        for k, e in enumerate(doc.get("content") or []):
            if e.get("archetype_node_id") == LAB:
                for j, ev in enumerate((e.get("data") or {}).get("events") or []):
                    n = sum(1 for i in (ev.get("data") or {}).get("items") or []
                            if i.get("archetype_node_id") == "at0005")
                    if n != 1:
                        expected.add((cid, k, j, "at0005", n))
                    if (ev.get("time") or {}).get("value") is None:
                        expected.add((cid, k, j, "time", 0))
            if e.get("archetype_node_id") == MED:
                for j, ac in enumerate(e.get("activities") or []):
                    n = sum(1 for i in (ac.get("description") or {}).get("items") or []
                            if i.get("archetype_node_id") == "at0070")
                    if n != 1:
                        expected.add((cid, k, j, "at0070", n))
    got = {tuple(r) for r in Q.missing_mandatory_nodes(spark, folder).collect()}
    assert got == expected


def test_reconcile_patient_admissions(spark, folder, state, all_docs):
    clean, _, _ = state
    patients = {p["patient_id"] for p in clean["patients"]}
    registry = {r.ehr_id: r.patient_id for r in spark.read.parquet(
        f"{folder}/ehr_registry.parquet").collect() if r.patient_id in patients}
    observed = {}
    for _, ehr, tpl, adm, _ in all_docs:
        n = _number(adm)
        if tpl == "Inpatient_Encounter" and ehr in registry and n is not None:
            observed.setdefault(registry[ehr], set()).add(n)
    expected_counts = {}
    for a in clean["admissions"]:
        expected_counts.setdefault(a["patient_id"], set()).add(a["admission_id"])
    expected = {(p, len(ids), len(observed.get(p, ())))
                for p, ids in expected_counts.items() if len(ids) != len(observed.get(p, ()))}
    got = {tuple(r) for r in Q.reconcile_patient_admissions(spark, folder).collect()}
    assert got == expected


def test_orphan_rows(spark, folder):
    from clinispark.operators import cleaning as C
    from clinispark.plans.tables import raw_tables
    raw = raw_tables(spark, folder)
    pats = {r.patient_id for r in C.clean_patients(raw["patients"]).collect()}
    adm = [r.asDict() for r in C.clean_admissions_unlinked(raw["admissions"]).collect()]
    adm_ids = {a["admission_id"] for a in adm}
    counts = {}
    for a in adm:
        if a["patient_id"] not in pats or a["patient_id"] is None:
            key = ("admissions->patients", a["patient_id"], a["admission_id"])
            counts[key] = counts.get(key, 0) + 1
    for link, df in (("labs->admissions", C.clean_labs_unlinked(raw["labs"])),
                     ("prescriptions->admissions", C.clean_prescriptions_unlinked(raw["prescriptions"]))):
        for r in df.select("patient_id", "admission_id").collect():
            if r.admission_id is None or r.admission_id not in adm_ids:
                key = (link, r.patient_id, r.admission_id)
                counts[key] = counts.get(key, 0) + 1
    got = {tuple(r)[:3]: r.n_rows for r in Q.orphan_rows(spark, folder).collect()}
    assert got == counts
