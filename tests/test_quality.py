"""The quality gate and the reconciliation must be seen to fail on bad data."""

import pytest
from pyspark.sql import functions as F
from clinispark.operators import reconcile as R
from clinispark.plans import jobs
from clinispark.plans.tables import clean_tables, raw_tables
from clinispark.sources.store import DocumentStore, Registry


@pytest.fixture(scope="module")
def good(spark):
    # Made-up, fully consistent clean tables.
    p = spark.createDataFrame([(1, "F", 50, None), (2, "M", 60, None)],
                              "patient_id long, gender string, age int, death_date timestamp_ntz")
    a = spark.sql("select 1L patient_id, 10L admission_id, timestamp_ntz'2150-01-01 10:00:00' "
                  "admit_time, timestamp_ntz'2150-01-02 10:00:00' discharge_time")
    lb = spark.sql("select 1L patient_id, 10L admission_id, 5L lab_item_id, "
                   "cast(null as timestamp_ntz) observation_time, 1.0d valuenum")
    rx = spark.sql("select 1L patient_id, 10L admission_id, 'x' drug, "
                   "cast(null as timestamp_ntz) med_start_time, 2.0d dose_value")
    return {"patients": p, "admissions": a, "labs": lb, "prescriptions": rx}


def test_standardize_stops_at_failed_gate(spark, sf001, scratch):
    registry = Registry(snapshot=f"{sf001}/ehr_registry.parquet", appended=f"{scratch}/reg")
    store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet", appended=f"{scratch}/docs")
    out = jobs.standardize(spark, raw_tables(spark, sf001), registry, store, f"{scratch}/clean")
    rows = out.collect()
    assert {r.stage for r in rows} == {"gate"} and len(rows) == 16
    assert jobs.overall_status(out) == "FAIL"
    assert store.read(spark).count() == DocumentStore(
        snapshot=f"{sf001}/ehr_compositions.parquet").read(spark).count()
    assert registry.read(spark).count() == Registry(
        snapshot=f"{sf001}/ehr_registry.parquet").read(spark).count()


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("loaded"))
    ct = clean_tables(spark, sf001)
    ct = jobs.CleanTables(*(df.cache() for df in ct.as_dict().values()))
    registry = Registry(appended=f"{scratch}/reg")
    store = DocumentStore(appended=f"{scratch}/docs")
    jobs.load_incremental(spark, ct, registry, store)
    return ct, store.read(spark).cache(), registry.read(spark).cache()


def _tamper(store, admission_id, pattern, replacement):
    return store.withColumn("composition", F.when(
        F.col("admission_id") == str(admission_id),
        F.regexp_replace("composition", pattern, replacement)).otherwise(F.col("composition")))


def test_reconcile_finds_injected_faults(spark, loaded):
    ct, store, registry = loaded
    with_labs = (ct.labs.groupBy("admission_id").count().where("count >= 2")
                 .join(ct.admissions.groupBy("admission_id").count().where("count = 1")
                       .select("admission_id"), "admission_id").orderBy("admission_id").first())
    target = with_labs.admission_id
    assert R.reconcile_lab_counts(ct.labs, store).where(F.col("admission_id") == target).count() == 0
    # Drop the last lab event of one document.
    damaged = _tamper(store, target, r',\{"_type":"INTERVAL_EVENT"(?!.*INTERVAL_EVENT).*?"archetype_node_id":"at0002"\}\]',
                      "]")
    lab_diff = R.reconcile_lab_counts(ct.labs, damaged).where(F.col("admission_id") == target).collect()
    assert len(lab_diff) == 1 and lab_diff[0].observed == lab_diff[0].expected - 1
    # Shift the stored start time of the same document.
    shifted = _tamper(store, target, r'"start_time":\{"_type":"DV_DATE_TIME","value":"(\d{4})',
                      '"start_time":{"_type":"DV_DATE_TIME","value":"1999')
    times = R.reconcile_admit_times(ct.admissions, shifted).collect()
    assert [r.admission_id for r in times] == [target]
    # Store the document twice: totals must no longer agree.
    doubled = store.unionByName(store.where(F.col("admission_id") == str(target))
                                .withColumn("composition_id", F.lit("copy")))
    totals = {r.entity: r.status for r in R.reconcile_totals(
        R.source_totals(ct.patients, ct.admissions, ct.labs, ct.prescriptions),
        R.store_totals(doubled, registry, ct.patients)).collect()}
    assert totals["admissions"] == "FAIL"
    # Change the first lab value: the value check reports a mismatch.
    changed = _tamper(store, target, r'("Conclusion"\},"value":\{"_type":"DV_TEXT","value":")[-0-9.]+',
                      "$1123456789.5")
    issues = R.reconcile_values(ct.admissions, ct.labs, ct.prescriptions, changed).where(
        F.col("admission_id") == target).collect()
    assert [(i.kind, i.issue) for i in issues] == [("lab", "value_mismatch")]
    strict = R.strict_lab_value_check(ct.admissions, ct.labs, changed).where(
        F.col("admission_id") == target).count()
    assert strict >= 1


def test_reconcile_report_all_pass_on_own_load(spark, loaded):
    ct, store, registry = loaded
    report = {r.seq: r.status for r in R.reconcile(ct.patients, ct.admissions, ct.labs,
                                                   ct.prescriptions, store, registry).collect()}
    assert len(report) == 12
    assert [report[s] for s in (1, 2, 3, 4, 8, 12)] == ["PASS"] * 6


def test_sample_is_seeded_and_bounded(spark, loaded):
    ct, store, _ = loaded
    shared = R.shared_admissions(ct.admissions, store)
    a = [r.admission_id for r in R.sample_admissions(shared, 10, 42).collect()]
    b = [r.admission_id for r in R.sample_admissions(shared.repartition(3), 10, 42).collect()]
    n = shared.count()
    assert sorted(a) == sorted(b) and len(a) == min(10, n) == len(set(a))
    assert set(a) <= {r.admission_id for r in shared.collect()}
    assert R.sample_admissions(shared, None).count() == n


def test_unmatched_orders_equals_pairwise_rule(spark):
    # Small made-up orders and stored activities covering every start-time case:
    # equal starts, a null start on either side, no activity, another drug,
    # repeated activities, a null admission and a hot admission with many rows.
    orders = [(1, "a", "2020-01-01T10:00:00"), (1, "a", "2020-01-01T11:00:00"),
              (1, "b", None), (2, "a", "2020-01-02T10:00:00"), (3, "c", "2020-01-03T10:00:00"),
              (None, "a", "2020-01-01T10:00:00"), (4, None, None), (5, "d", None)]
    orders += [(9, "h", f"2020-02-01T{h:02d}:00:00") for h in range(24)]
    acts = [(1, "a", "2020-01-01T10:00:00"), (1, "a", "2020-01-01T10:00:00"),
            (1, "b", "2020-01-01T09:00:00"), (2, "a", None), (3, "x", None),
            (None, "a", "2020-01-01T10:00:00"), (4, None, None)]
    acts += [(9, "h", f"2020-02-01T{h:02d}:00:00") for h in range(0, 24, 2)] * 3
    rx = spark.createDataFrame(orders, "admission_id long, r_drug string, r_start string")
    ac = spark.createDataFrame(acts, "a_adm long, a_drug string, a_start string")

    def key(t):
        return tuple((x is None, x) for x in t)
    got = sorted((tuple(r) for r in R._unmatched_orders(rx, ac).collect()), key=key)

    def matches(o, a):
        return (o[0] is not None and o[0] == a[0] and o[1] is not None and o[1] == a[1]
                and (o[2] is None or a[2] is None or o[2] == a[2]))
    expected = sorted((o for o in orders if not any(matches(o, a) for a in acts)), key=key)
    assert got == expected


def test_standardize_loads_and_reconciles_after_a_passed_gate(spark, sf001, scratch):
    # Raw rows that pass the gate: every patient, admission, lab and order key once, all values sound.
    raw = raw_tables(spark, sf001)
    once = lambda df, key: df.join(df.groupBy(key).count().where("count = 1").select(key), key, "left_semi")
    raw["patients"] = once(raw["patients"].where("subject_id is not null"), "subject_id")
    raw["admissions"] = once(raw["admissions"], "hadm_id")
    raw["labs"] = raw["labs"].where("valuenum rlike '^[0-9.]+$' and charttime is not null")
    registry, store = Registry(appended=f"{scratch}/registry"), DocumentStore(appended=f"{scratch}/documents")
    report = jobs.standardize(spark, raw, registry, store, f"{scratch}/clean").collect()
    status = {(r.stage, r.seq): r.status for r in report}
    assert {s for (stage, _), s in status.items() if stage == "gate"} <= {"PASS", "WARN"}
    assert [status["reconcile", i] for i in range(1, 13)] == ["PASS"] * 12


def test_report_shows_a_lost_order_and_unexpected_orders(spark, loaded):
    ct, store, registry = loaded

    def report(orders):
        rows = R.reconcile(ct.patients, ct.admissions, ct.labs, orders, store, registry, k=None).collect()
        return {r.seq: (r.observed, r.status) for r in rows}

    order = ct.prescriptions.join(ct.prescriptions.groupBy("admission_id").count().where("count > 1"),
                                  "admission_id").first()
    fewer = ct.prescriptions.where(F.col("_ord") != order["_ord"])
    assert [r.admission_id for r in R.reconcile_medication_counts(fewer, store).collect()] == [order.admission_id]
    found = report(fewer)
    assert found[5] == found[6] == found[8] == (0, "PASS") and found[7] == (1, "FAIL") and found[4][1] == "FAIL"
    # Without any orders of the admission, its document has some that the source lacks.
    assert report(ct.prescriptions.where(F.col("admission_id") != order.admission_id))[8] == (1, "FAIL")


def test_unreadable_store_fails_the_report(spark, loaded, scratch):
    ct, _, _ = loaded
    report = jobs.reconcile_saved(spark, ct, Registry(), DocumentStore(snapshot=f"{scratch}/missing")).collect()
    assert sorted(r.seq for r in report) == list(range(1, 13))
    assert {r.seq for r in report if r.status == "FAIL"} == {1, 2, 3, 4, 5, 6, 7, 8, 12}  # those that need the store


def test_lab_without_a_value_is_no_mismatch(spark, loaded):
    ct, store, _ = loaded
    # A lab with a flag only: its own document says nothing about a value.
    labs = ct.labs.withColumn("valuenum", F.lit(None).cast("double")).withColumn("value", F.lit(None).cast("string"))
    issues = R.reconcile_values(ct.admissions, labs, ct.prescriptions, store).where("kind = 'lab'")
    assert issues.count() == 0


def test_checks_of_documents_parsed_once_equal_checks_of_their_texts(spark, loaded):
    ct, store, registry = loaded
    # Documents damaged for the test: cut off, emptied, mistyped, or with other values, labels and times.
    text, kind = F.col("composition"), F.pmod(F.xxhash64("composition_id"), F.lit(8))
    damaged = store.withColumn("composition", F.when(kind == 0, F.substring(text, 1, 300)).when(kind == 1, '{"content":[]}')
                               .when(kind == 2, F.regexp_replace(text, '"time":\\{[^{}]*\\}', '"time":"soon"'))
                               .when(kind == 3, F.regexp_replace(text, '"value":"[0-9.]+ [^"]*"', '"value":"-1"'))
                               .when(kind == 4, F.replace(text, F.lit("Medication item"), F.lit("Drug")))
                               .when(kind == 5, F.regexp_replace(text, "T[0-9]{2}:", "T00:")).otherwise(text))
    facts = R.document_facts(damaged)
    checks = {
        "totals": lambda s: R.store_totals(s, registry, ct.patients),
        "labs": lambda s: R.reconcile_lab_counts(ct.labs, s),
        "orders": lambda s: R.reconcile_medication_counts(ct.prescriptions, s),
        "times": lambda s: R.reconcile_admit_times(ct.admissions, s),
        "children": lambda s: R.unexpected_children(ct.admissions, ct.labs.limit(1), ct.prescriptions.limit(1), s),
        "values": lambda s: R.reconcile_values(ct.admissions, ct.labs, ct.prescriptions, s),
        "empty": lambda s: R.empty_compositions(s),
    }
    for name, check in checks.items():
        found = sorted(map(str, check(facts).collect()))
        assert found and found == sorted(map(str, check(damaged).collect())), name


def test_a_saved_report_parses_each_document_once(spark, loaded, scratch):
    ct, store, registry = loaded
    R.document_facts(store).write.parquet(f"{scratch}/facts")
    parts = R.report_parts(ct.patients, ct.admissions, ct.labs, ct.prescriptions, lambda: store, lambda: registry, None,
                           facts=lambda: spark.read.parquet(f"{scratch}/facts"))
    for names, compute in parts:
        assert "from_json" not in compute()._jdf.queryExecution().optimizedPlan().toString(), names
