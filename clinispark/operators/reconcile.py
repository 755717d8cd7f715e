"""Reconciliation of the document store and registry against the clean tables.

Totals and per-key counts are aggregates joined on their key; value checks
are equi-joins on (admission, item, second) or (admission, drug) with the
remaining condition as a join predicate, written as semi and anti joins so
that candidates never multiply output rows.  Mismatch details stay
distributed as tables; only the twelve summary rows of :func:`reconcile`
are meant for the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinispark.functions import (
    comparable_timestamp,
    expected_lab_value,
    iso_seconds,
    leading_number,
    normalize_id,
    parse_lab_item_id,
    strip_text,
    value_matches,
)
from clinispark.operators.extract import (
    each_part,
    first_entry,
    item_by_label,
    item_value,
    lab_events,
    medication_activities,
    parsed_documents,
)
from clinispark.operators.registry import resolve_patient
from clinispark.schemas import DOCUMENT, ENCOUNTER_TEMPLATE, LAB_ARCHETYPE, MEDICATION_ARCHETYPE, ORD, prune
from clinispark.sources.store import array_count, scan_compositions, template_documents

ENTITIES = ["patients", "admissions", "labs", "prescriptions"]
REPORT_SCHEMA = "seq int, check string, expected bigint, observed bigint, status string"


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def _entity_rows(pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    return _union_all([df.select(F.lit(name).alias("entity"), F.col("n").cast("long").alias("n"))
                       for name, df in pairs])


# --------------------------------------------------------------------------- documents parsed once
_FACTS_SCHEMA = prune(DOCUMENT, [
    "context.start_time.value", "content.archetype_node_id", "content.data.events.time.value",
    "content.data.events.data.items.name.value", "content.data.events.data.items.value.value",
    *(f"content.activities.description.items.{path}" for path in (
        "name.value", "value.value", "value.id", "items.name.value", "items.value.value", "items.value.id"))])


def document_facts(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """What the checks below compare of each encounter document, from a single parse of its text.

    They take these rows in place of the store's.  Saved, the rows spare each
    check its own parse, and joins move a few texts instead of whole documents.
    """
    content = F.col("_doc.content")
    entries = parsed_documents(store, template_id, _FACTS_SCHEMA).select(
        "composition_id", "ehr_id", "template_id", "admission_id",
        F.col("_doc.context.start_time.value").alias("start_time"),
        (content.isNull() | (F.size(content) == 0)).alias("is_empty"),
        first_entry(content, LAB_ARCHETYPE)["data"]["events"].alias("_events"),
        first_entry(content, MEDICATION_ARCHETYPE)["activities"].alias("_activities"))

    def event(e):
        items = e["data"]["items"]
        return F.struct(e["time"]["value"].alias("time"),
                        item_by_label(items, "Test name")["value"]["value"].alias("test_name"),
                        item_by_label(items, "Conclusion")["value"]["value"].alias("conclusion"))

    def activity(a):
        items = a["description"]["items"]
        details = item_by_label(items, "Order details")["items"]
        return F.struct(item_value(items, "Medication item").alias("drug"),
                        item_value(details, "Order start date/time").alias("start"))

    return entries.select(
        "composition_id", "ehr_id", "template_id", "admission_id", "start_time", "is_empty",
        array_count(F.col("_events")).cast("int").alias("n_lab_events"),
        array_count(F.col("_activities")).cast("int").alias("n_med_activities"),
        F.transform("_events", event).alias("events"), F.transform("_activities", activity).alias("activities"))


def _is_parsed(store: DataFrame) -> bool:
    return "composition" not in store.columns


def _summaries(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    return template_documents(store, template_id) if _is_parsed(store) else scan_compositions(store, template_id)


# --------------------------------------------------------------------------- totals
def source_totals(patients: DataFrame, admissions: DataFrame, labs: DataFrame,
                  prescriptions: DataFrame) -> DataFrame:
    """Distinct patients and admissions, lab and order rows of the clean source."""
    return _entity_rows([
        ("patients", patients.agg(F.count_distinct("patient_id").alias("n"))),
        ("admissions", admissions.agg(F.count_distinct("admission_id").alias("n"))),
        ("labs", labs.agg(F.count(F.lit(1)).alias("n"))),
        ("prescriptions", prescriptions.agg(F.count(F.lit(1)).alias("n"))),
    ])


def approx_distinct(col: str, lg_k: int = 16):
    """Distinct non-null count from a mergeable HLL sketch with 2^lg_k buckets.

    The relative standard error is about 1.04 / sqrt(2^lg_k) (0.4% for the
    default); partial sketches are merged instead of shuffling every id.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_source_totals(patients: DataFrame, admissions: DataFrame, labs: DataFrame,
                         prescriptions: DataFrame, lg_k: int = 16) -> DataFrame:
    """As :func:`source_totals`, with sketch-based distinct patient and admission counts."""
    return _entity_rows([
        ("patients", patients.agg(approx_distinct("patient_id", lg_k).alias("n"))),
        ("admissions", admissions.agg(approx_distinct("admission_id", lg_k).alias("n"))),
        ("labs", labs.agg(F.count(F.lit(1)).alias("n"))),
        ("prescriptions", prescriptions.agg(F.count(F.lit(1)).alias("n"))),
    ])


def store_totals(store: DataFrame, registry: DataFrame, patients: DataFrame) -> DataFrame:
    """Mapped patients, encounter document rows, summed lab events and activities, registry rows."""
    summary = _summaries(store)
    docs = summary.agg(F.count(F.lit(1)).alias("d"), F.sum("n_lab_events").alias("l"),
                       F.sum("n_med_activities").alias("m"))
    mapped = registry.join(patients.select("patient_id"), "patient_id", "left_semi")
    return _entity_rows([
        ("patients", mapped.agg(F.count(F.lit(1)).alias("n"))),
        ("admissions", docs.select(F.col("d").alias("n"))),
        ("labs", docs.select(F.coalesce("l", F.lit(0)).alias("n"))),
        ("prescriptions", docs.select(F.coalesce("m", F.lit(0)).alias("n"))),
        ("registry", registry.agg(F.count(F.lit(1)).alias("n"))),
    ])


def reconcile_totals(source: DataFrame, store: DataFrame) -> DataFrame:
    """Source against store totals for the four entities, seq 1..4."""
    both = (source.select("entity", F.col("n").alias("expected"), F.lit(None).cast("long").alias("observed"))
            .unionByName(store.select("entity", F.lit(None).cast("long").alias("expected"),
                                      F.col("n").alias("observed"))))
    seq = F.array_position(F.array(*[F.lit(e) for e in ENTITIES]), F.col("entity")).cast("int")
    out = (both.where(F.col("entity").isin(*ENTITIES)).groupBy("entity")
           .agg(F.max("expected").alias("expected"), F.max("observed").alias("observed")))
    return out.select(seq.alias("seq"), "entity", "expected", "observed",
                      F.when(F.col("expected") == F.col("observed"), "PASS").otherwise("FAIL")
                      .alias("status"))


# --------------------------------------------------------------------------- per-key counts
def admissions_per_patient(admissions: DataFrame) -> DataFrame:
    """Distinct non-null admissions per non-null patient."""
    return (admissions.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
            .agg(F.count_distinct("admission_id").alias("n_admissions")))


def events_per_admission(labs: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Lab and order rows per non-null admission, kind 'lab' or 'medication'."""
    def count(df, kind):
        return (df.where(F.col("admission_id").isNotNull()).groupBy("admission_id")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(kind).alias("kind"), "admission_id", "n_rows"))
    return count(labs, "lab").unionByName(count(prescriptions, "medication"))


def first_documents(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """Per admission number, the encounter document with the smallest composition_id."""
    summary = _summaries(store, template_id).withColumn(
        "admission_number", normalize_id("admission_id"))
    return (summary.where(F.col("admission_number").isNotNull())
            .groupBy("admission_number")
            .agg(F.min_by(F.struct("composition_id", "n_lab_events", "n_med_activities",
                                   "start_time"), F.col("composition_id")).alias("d"))
            .select("admission_number", "d.*"))


def last_document_ids(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """Per admission number, the largest composition_id (no document is parsed)."""
    return (template_documents(store, template_id)
            .select("composition_id", normalize_id("admission_id").alias("admission_number"))
            .where(F.col("admission_number").isNotNull())
            .groupBy("admission_number").agg(F.max("composition_id").alias("composition_id")))


def reconcile_patient_admissions(admissions: DataFrame, store: DataFrame, registry: DataFrame,
                                 patients: DataFrame) -> DataFrame:
    """Source patients whose admission count differs from their stored documents' count."""
    expected = admissions_per_patient(admissions).withColumnRenamed("n_admissions", "expected")
    observed = (resolve_patient(template_documents(store), registry, patients)
                .where(F.col("patient_id").isNotNull())
                .groupBy("patient_id").agg(F.count_distinct("admission_number").alias("observed")))
    return (expected.join(observed, "patient_id", "left")
            .select("patient_id", "expected", F.coalesce("observed", F.lit(0)).alias("observed"))
            .where(F.col("expected") != F.col("observed")))


def _reconcile_child_counts(children: DataFrame, store: DataFrame, count_col: str) -> DataFrame:
    expected = (children.where(F.col("admission_id").isNotNull()).groupBy("admission_id")
                .agg(F.count(F.lit(1)).alias("expected")))
    docs = first_documents(store).select(F.col("admission_number").alias("admission_id"),
                                         F.col(count_col).cast("long").alias("observed"))
    return (expected.join(docs, "admission_id", "left")
            .select("admission_id", "expected", F.coalesce("observed", F.lit(0)).alias("observed"))
            .where(F.col("expected") != F.col("observed")))


def reconcile_lab_counts(labs: DataFrame, store: DataFrame) -> DataFrame:
    """Admissions whose clean lab count differs from the events of their first document."""
    return _reconcile_child_counts(labs, store, "n_lab_events")


def reconcile_medication_counts(prescriptions: DataFrame, store: DataFrame) -> DataFrame:
    """Admissions whose clean order count differs from the activities of their first document."""
    return _reconcile_child_counts(prescriptions, store, "n_med_activities")


# --------------------------------------------------------------------------- shared admissions
def shared_admissions(admissions: DataFrame, store: DataFrame) -> DataFrame:
    """Non-null admission ids present in the clean admissions and among encounter documents."""
    stored = (template_documents(store).select(normalize_id("admission_id").alias("admission_id"))
              .where(F.col("admission_id").isNotNull()))
    source = admissions.select("admission_id").where(F.col("admission_id").isNotNull())
    return source.intersect(stored)


def sample_admissions(ids: DataFrame, k: int | None = 10, seed: int = 42) -> DataFrame:
    """Exactly ``min(k, n)`` distinct ids, chosen by a seeded hash; ``k=None`` keeps all.

    Hash order does not depend on partitioning, so the sample is repeatable;
    the top-k is a bounded ``TakeOrderedAndProject``.
    """
    distinct = ids.select("admission_id").distinct()
    if k is None:
        return distinct
    order = F.xxhash64(F.lit(seed), F.col("admission_id"))
    return distinct.orderBy(order, F.col("admission_id")).limit(k)


def last_documents_of(store: DataFrame, shared: DataFrame) -> DataFrame:
    """Store rows of the last document of each shared admission, with ``admission_number``."""
    last = last_document_ids(store).join(
        shared.select(F.col("admission_id").alias("admission_number")), "admission_number",
        "left_semi")
    return template_documents(store).join(last, "composition_id", "inner")


def reconcile_admit_times(admissions: DataFrame, store: DataFrame) -> DataFrame:
    """Shared admissions whose stored start differs from the clean admit time to the second."""
    shared = shared_admissions(admissions, store)
    firsts = (admissions.join(shared, "admission_id", "left_semi").groupBy("admission_id")
              .agg(F.min_by("admit_time", F.col(ORD)).alias("admit_time"))
              .select("admission_id", iso_seconds("admit_time").alias("expected")))
    summary = _summaries(last_documents_of(store, shared)).withColumn(
        "admission_id", normalize_id("admission_id"))
    lasts = (summary.groupBy("admission_id")
             .agg(F.max_by("start_time", F.col("composition_id")).alias("start_time"))
             .select("admission_id", comparable_timestamp("start_time").alias("observed")))
    return (firsts.join(lasts, "admission_id", "inner")
            .where(~F.col("expected").eqNullSafe(F.col("observed"))))


def unexpected_children(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame,
                        store: DataFrame) -> DataFrame:
    """Shared admissions whose last document has labs or orders the clean source lacks."""
    shared = shared_admissions(admissions, store)
    summary = (_summaries(last_documents_of(store, shared))
               .withColumn("admission_id", normalize_id("admission_id")))

    def kind(count_col, children, name):
        with_children = summary.where(F.col(count_col) > 0).select("admission_id")
        source = (children.select("admission_id").where(F.col("admission_id").isNotNull())
                  .distinct())
        return (with_children.join(source, "admission_id", "left_anti").distinct()
                .select("admission_id", F.lit(name).alias("kind")))
    return kind("n_lab_events", labs, "lab").unionByName(
        kind("n_med_activities", prescriptions, "medication"))


def first_children(labs: DataFrame, prescriptions: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` clean labs and orders of every admission in source order.

    Output: kind, admission_id, pos, item, item_time.  The rank filter lets
    Spark cut each key to ``n`` rows before the shuffle (window group limit).
    """
    def firsts(df, kind, item, when):
        w = Window.partitionBy("admission_id").orderBy(ORD)
        return (df.where(F.col("admission_id").isNotNull())
                .withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
                .select(F.lit(kind).alias("kind"), "admission_id", F.col("pos").cast("int"),
                        item.alias("item"), F.col(when).alias("item_time")))
    return firsts(labs, "lab", F.col("lab_item_id").cast("string"), "observation_time").unionByName(
        firsts(prescriptions, "medication", F.col("drug"), "med_start_time"))


def _first_n(df: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("admission_id").orderBy(ORD)
    return df.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= n)


def _stored_events(store: DataFrame, shared: DataFrame) -> DataFrame:
    docs = last_documents_of(store, shared)
    if _is_parsed(store):
        ev = each_part(docs, "events", "event_pos", "event", "admission_id").select(
            "admission_id", "event_pos", parse_lab_item_id(F.col("event.test_name")).alias("lab_item_id"),
            F.col("event.time").alias("event_time"), "event.conclusion")
    else:
        ev = lab_events(docs)
    return ev.select(normalize_id("admission_id").alias("e_adm"), "event_pos",
                     F.col("lab_item_id").alias("e_item"),
                     comparable_timestamp("event_time").alias("e_sec"), "conclusion")


def _stored_activities(store: DataFrame, shared: DataFrame) -> DataFrame:
    docs = last_documents_of(store, shared)
    if _is_parsed(store):
        acts = each_part(docs, "activities", "activity_pos", "act", "admission_id").select(
            "admission_id", "act.drug", comparable_timestamp(F.col("act.start")).alias("start_time"))
    else:
        acts = medication_activities(docs)
    return acts.select(normalize_id("admission_id").alias("a_adm"),
                       F.lower(strip_text("drug")).alias("a_drug"),
                       F.col("start_time").alias("a_start"))


def _lab_key(labs: DataFrame, events: DataFrame) -> Column:
    return ((labs["admission_id"] == events["e_adm"])
            & labs["lab_item_id"].eqNullSafe(events["e_item"])
            & labs["l_sec"].eqNullSafe(events["e_sec"]))


def _unmatched_orders(rx: DataFrame, acts: DataFrame) -> DataFrame:
    """Orders no activity matches: same admission and drug, and equal or absent start times.

    Activities are first reduced to one row per (admission, drug), flagging a
    null start, and to their distinct non-null starts; the check is then two
    equality joins, so a hot admission or drug never compares rows pairwise.
    """
    keys = (acts.groupBy("a_adm", "a_drug")
            .agg(F.bool_or(F.col("a_start").isNull()).alias("_any_start")))
    starts = acts.where(F.col("a_start").isNotNull()).select(
        F.col("a_adm").alias("_s_adm"), F.col("a_drug").alias("_s_drug"),
        F.col("a_start").alias("_s_start")).distinct()
    keyed = rx.join(keys, (rx["admission_id"] == keys["a_adm"]) & (rx["r_drug"] == keys["a_drug"]),
                    "left")
    open_rows = keyed.where(F.col("a_adm").isNull()
                            | (F.col("r_start").isNotNull() & ~F.col("_any_start")))
    exact = ((open_rows["admission_id"] == starts["_s_adm"]) & (open_rows["r_drug"] == starts["_s_drug"])
             & (open_rows["r_start"] == starts["_s_start"]))
    return open_rows.join(starts, exact, "left_anti").drop("a_adm", "a_drug", "_any_start")


def _prepared_labs(labs: DataFrame) -> DataFrame:
    return labs.withColumn("l_sec", iso_seconds("observation_time"))


def _prepared_orders(prescriptions: DataFrame) -> DataFrame:
    return (prescriptions.withColumn("r_drug", F.lower(strip_text("drug")))
            .withColumn("r_start", iso_seconds("med_start_time")))


def reconcile_values(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame,
                     store: DataFrame, n: int = 3, shared: DataFrame | None = None) -> DataFrame:
    """First issue per shared admission and kind among its first ``n`` labs and orders.

    Lab: the first stored event with the same item and second decides
    ('missing' if none, 'value_mismatch' if its conclusion does not carry
    the expected value; a lab without a value has none to carry).  Order: any activity with the same normalised drug
    and a compatible start time matches, else 'missing'.
    """
    shared = shared if shared is not None else shared_admissions(admissions, store)
    lab3 = _first_n(_prepared_labs(labs.join(shared, "admission_id", "left_semi")), n)
    events = _stored_events(store, shared)
    # The first event per (admission, item, second), combined map-side, so each lab meets one.
    first_events = (events.groupBy("e_adm", "e_item", "e_sec")
                    .agg(F.min_by(F.struct("conclusion", F.lit(True).alias("found")),
                                  F.col("event_pos")).alias("hit")))
    decided = (lab3.join(first_events, _lab_key(lab3, first_events), "left")
               .select("admission_id", "pos", "hit",
                       expected_lab_value("valuenum", "unit", "value").alias("expected")))
    lab_issue = F.when(F.col("hit.found").isNull(), "missing").when(
        F.col("expected").isNotNull() & ~value_matches(F.col("expected"), F.col("hit.conclusion")), "value_mismatch")
    lab_issues = decided.select("admission_id", F.lit("lab").alias("kind"), "pos",
                                lab_issue.alias("issue")).where(F.col("issue").isNotNull())

    rx3 = _first_n(_prepared_orders(prescriptions.join(shared, "admission_id", "left_semi")), n)
    acts = _stored_activities(store, shared)
    med_issues = (_unmatched_orders(rx3, acts)
                  .select("admission_id", F.lit("medication").alias("kind"), "pos",
                          F.lit("missing").alias("issue")))
    issues = lab_issues.unionByName(med_issues)
    return (issues.groupBy("admission_id", "kind")
            .agg(F.min_by(F.struct("pos", "issue"), F.col("pos")).alias("f"))
            .select("admission_id", "kind", "f.pos", "f.issue"))


def strict_lab_value_check(admissions: DataFrame, labs: DataFrame, store: DataFrame,
                           tol: float = 1e-6) -> DataFrame:
    """Every clean lab of a shared admission that no candidate event's conclusion confirms.

    Candidates share item and second; a number must lead the conclusion and
    lie within ``tol`` of valuenum, or, without valuenum, the conclusion must
    contain the value text (case-blind).
    """
    shared = shared_admissions(admissions, store)
    rows = _prepared_labs(labs.join(shared, "admission_id", "left_semi"))
    events = _stored_events(store, shared).select("e_adm", "e_item", "e_sec", "conclusion").distinct()
    number_ok = (rows["valuenum"].isNotNull()
                 & (F.abs(leading_number(events["conclusion"]) - rows["valuenum"]) <= F.lit(tol)))
    text_ok = (rows["valuenum"].isNull()
               & F.lower(events["conclusion"]).contains(F.lower(rows["value"])))
    unmatched = rows.join(events, _lab_key(rows, events) & (number_ok | text_ok), "left_anti")
    return (unmatched.groupBy("admission_id", "lab_item_id", "observation_time", "valuenum")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def medication_mismatches(admissions: DataFrame, prescriptions: DataFrame,
                          store: DataFrame) -> DataFrame:
    """Distinct clean orders of shared admissions that no activity of the last document matches."""
    shared = shared_admissions(admissions, store)
    rows = _prepared_orders(prescriptions.join(shared, "admission_id", "left_semi"))
    acts = _stored_activities(store, shared)
    return (_unmatched_orders(rows, acts)
            .select("admission_id", "drug", "med_start_time").distinct())


# --------------------------------------------------------------------------- edge audits
def audit_source_anomalies(patients: DataFrame, admissions: DataFrame,
                           prescriptions: DataFrame) -> DataFrame:
    """Null patient ids, null id cells of admissions, non-positive doses (3 rows)."""
    rows = [
        (1, "patients_missing_id", patients.agg(F.count_if(F.col("patient_id").isNull()).alias("n"))),
        (2, "admissions_missing_ids", admissions.agg(
            (F.count_if(F.col("patient_id").isNull())
             + F.count_if(F.col("admission_id").isNull())).alias("n"))),
        (3, "nonpositive_doses", prescriptions.agg(F.count_if(F.col("dose_value") <= 0).alias("n"))),
    ]
    return _union_all([df.select(F.lit(seq).cast("int").alias("seq"), F.lit(name).alias("check"),
                                 F.col("n").cast("long").alias("n")) for seq, name, df in rows])


def empty_compositions(store: DataFrame) -> DataFrame:
    """Encounter documents with no, a null or an empty ``content``."""
    docs = template_documents(store)
    if _is_parsed(store):
        return docs.where("is_empty").select("composition_id", "admission_id")
    content = F.from_json("composition", "content array<struct<_type string>>")["content"]
    return (docs.where(content.isNull() | (F.size(content) == 0))
            .select("composition_id", "admission_id"))


# --------------------------------------------------------------------------- the report
def _report_row(seq: int, check: str, df: DataFrame, expected: Column | None, observed: Column,
                status: Column) -> DataFrame:
    return df.select(F.lit(seq).cast("int").alias("seq"), F.lit(check).alias("check"),
                     (expected if expected is not None else F.lit(None)).cast("long").alias("expected"),
                     observed.cast("long").alias("observed"), status.alias("status"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _fail_if_any(seq: int, check: str, found: DataFrame) -> DataFrame:
    return _report_row(seq, check, _count(found), None, F.col("n"), F.when(F.col("n") == 0, "PASS").otherwise("FAIL"))


def _sample_row(patients, admissions, labs, prescriptions, store: DataFrame, k: int | None, seed: int) -> DataFrame:
    sample = sample_admissions(shared_admissions(admissions, store), k, seed)
    sampled = admissions.join(sample, "admission_id", "left_semi")
    issues = [reconcile_values(admissions, labs, prescriptions, store, shared=sample),
              reconcile_admit_times(sampled, store), unexpected_children(sampled, labs, prescriptions, store)]
    extra = _union_all([sample.select(F.lit(1).alias("s"), F.lit(0).alias("i")),
                        *(x.select(F.lit(0).alias("s"), F.lit(1).alias("i")) for x in issues)])
    sums = extra.agg(F.coalesce(F.sum("s"), F.lit(0)).alias("s"),
                     F.coalesce(F.sum("i"), F.lit(0)).alias("n"))
    return _report_row(8, "sample_values", sums, None, F.col("n"),
                       F.when(F.col("s") == 0, "WARN").when(F.col("n") == 0, "PASS").otherwise("FAIL"))


def report_parts(patients: DataFrame, admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame,
                 store: Callable[[], DataFrame], registry: Callable[[], DataFrame],
                 k: int | None = 10, seed: int = 42,
                 facts: Callable[[], DataFrame] | None = None) -> list[tuple[dict[int, str], Callable[[], DataFrame]]]:
    """The parts of the reconciliation report: the rows (seq, check) of each, and how to compute them.

    ``store`` and ``registry`` are read when a part needs them, so that a part
    can't read them leaves the others alone.  ``facts`` gives saved
    :func:`document_facts` to the parts that would each parse the documents.
    """
    facts = facts or store

    def totals():
        found = reconcile_totals(source_totals(patients, admissions, labs, prescriptions),
                                 store_totals(facts(), registry(), patients))
        return found.select("seq", F.concat(F.lit("total_"), "entity").alias("check"), "expected", "observed", "status")

    def anomalies():
        found = audit_source_anomalies(patients, admissions, prescriptions)
        return found.select((F.col("seq") + 8).cast("int").alias("seq"), "check",
                            F.lit(None).cast("long").alias("expected"), F.col("n").alias("observed"),
                            F.when(F.col("n") == 0, "PASS").otherwise("WARN").alias("status"))

    single = {
        5: ("patient_admission_counts", lambda: reconcile_patient_admissions(admissions, store(), registry(), patients)),
        6: ("lab_counts", lambda: reconcile_lab_counts(labs, facts())),
        7: ("medication_counts", lambda: reconcile_medication_counts(prescriptions, facts())),
        12: ("empty_compositions", lambda: empty_compositions(facts())),
    }
    return [({i: f"total_{e}" for i, e in enumerate(ENTITIES, 1)}, totals),
            *(({seq: check}, lambda seq=seq, check=check, find=find: _fail_if_any(seq, check, find()))
              for seq, (check, find) in single.items()),
            ({8: "sample_values"}, lambda: _sample_row(patients, admissions, labs, prescriptions, facts(), k, seed)),
            ({9: "patients_missing_id", 10: "admissions_missing_ids", 11: "nonpositive_doses"}, anomalies)]


def reconcile(patients: DataFrame, admissions: DataFrame, labs: DataFrame,
              prescriptions: DataFrame, store: DataFrame, registry: DataFrame,
              k: int | None = 10, seed: int = 42) -> DataFrame:
    """The twelve-row reconciliation report (seq, check, expected, observed, status)."""
    parts = report_parts(patients, admissions, labs, prescriptions, lambda: store, lambda: registry, k, seed)
    return _union_all([compute() for _, compute in parts])
