"""Nesting children under admissions and building encounter documents.

Children are grouped on ``admission_id`` as narrow rows (position, item,
time and the already rendered text) and the constant document wrappers are
added after the grouping, so the shuffle moves only what varies.  The
grouped sides come out hash-partitioned on ``admission_id``, so joining
them back to the admissions shuffles only the admission side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinispark import schemas as T
from clinispark.functions import (
    iso_seconds,
    lab_conclusion,
    lab_test_name,
    medication_directions,
    medication_timing,
)
from clinispark.schemas import ORD


@dataclass(frozen=True)
class DocumentProfile:
    """Constants written into every document; all can be overridden."""

    template_id: str = T.ENCOUNTER_TEMPLATE
    name: str = "Inpatient Encounter"
    rm_version: str = "1.0.4"
    language: str = "en"
    territory: str = "IN"
    composer: str = "System Migration Service"
    setting: tuple = ("other care", "238")
    category: tuple = ("event", "433")
    event_width: str = "PT42H"
    math_function: tuple = ("minimum", "145")
    encoding: str = "ISO-10646-UTF-1"


DEFAULT_PROFILE = DocumentProfile()


# --------------------------------------------------------------------------- node helpers
def _mk(schema: StructType, **values) -> Column:
    """A struct of exactly ``schema``'s fields, in order; absent fields are typed nulls.

    Given values are text or structs built by this function, so they already
    have the field's type and need no cast; only the nulls are typed.
    """
    cols = []
    for field in schema.fields:
        value = values.get(field.name)
        if value is None:
            col = F.lit(None).cast(field.dataType)
        elif isinstance(value, Column):
            col = value
        else:
            col = F.lit(value)
        cols.append(col.alias(field.name))
    return F.struct(*cols)


def _text(value, kind: str = "DV_TEXT") -> Column:
    return _mk(T.TEXT, _type=kind, value=value)


def _code(terminology: str, code) -> Column:
    return _mk(T.CODE, _type="CODE_PHRASE",
               terminology_id=_mk(T.TEXT, _type="TERMINOLOGY_ID", value=terminology),
               code_string=code)


def _coded(value, terminology: str, code) -> Column:
    return _mk(T.CODED, _type="DV_CODED_TEXT", value=value, defining_code=_code(terminology, code))


def _element(schema: StructType, node: str, label: str, dv_type: str, value: Column,
             as_id: bool = False) -> Column:
    dv = _mk(T.DV, _type=dv_type, id=value) if as_id else _mk(T.DV, _type=dv_type, value=value)
    return _mk(schema, _type="ELEMENT", name=_text(label), value=dv, archetype_node_id=node)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _details(archetype: str, profile: DocumentProfile, template: str | None = None) -> Column:
    return _mk(T.DETAILS, archetype_id=_mk(T.DETAILS["archetype_id"].dataType, value=archetype),
               template_id=(_mk(T.DETAILS["template_id"].dataType, value=template)
                            if template else None),
               rm_version=profile.rm_version)


def _entry_common(profile: DocumentProfile, archetype: str, kind: str, name: str) -> dict:
    return dict(
        _type=kind, name=_text(name), archetype_details=_details(archetype, profile),
        language=_code("ISO_639-1", profile.language),
        encoding=_code("IANA_character-sets", profile.encoding),
        subject=_mk(T.PARTY, _type="PARTY_SELF"), archetype_node_id=archetype)


# --------------------------------------------------------------------------- nesting
def nest_labs(labs: DataFrame) -> DataFrame:
    """Labs per admission in source order, as narrow event rows, with their count."""
    row = F.struct(
        F.col(ORD), F.col("lab_item_id"), iso_seconds("observation_time").alias("time"),
        lab_conclusion("valuenum", "value", "unit", "ref_range_lower", "ref_range_upper",
                       "flag").alias("conclusion"))
    return (labs.where(F.col("admission_id").isNotNull())
            .groupBy("admission_id")
            .agg(F.array_sort(F.collect_list(row)).alias("labs"), F.count("*").alias("n_labs")))


def nest_prescriptions(rx: DataFrame) -> DataFrame:
    """Orders per admission in source order, as narrow activity rows, with their count."""
    row = F.struct(
        F.col(ORD), F.col("drug"), F.col("route"),
        medication_directions("dose_value", "dose_unit", "route", "doses_per_24_hrs")
        .alias("directions"),
        medication_timing("doses_per_24_hrs").alias("timing"),
        iso_seconds("med_start_time").alias("start"), iso_seconds("med_stop_time").alias("stop"))
    return (rx.where(F.col("admission_id").isNotNull())
            .groupBy("admission_id")
            .agg(F.array_sort(F.collect_list(row)).alias("orders"), F.count("*").alias("n_meds")))


def nest_admissions(admissions: DataFrame) -> DataFrame:
    """Each patient's admission ids in source order, repeats kept, with the list length."""
    return (admissions.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.array_sort(F.collect_list(F.struct(ORD, "admission_id"))).alias("_adm"))
            .select("patient_id", F.size("_adm").cast("long").alias("n_admissions"),
                    F.transform("_adm", lambda a: a["admission_id"]).alias("admission_ids")))


def first_per_key(df: DataFrame, key: str, order: str = ORD) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    Written as a grouped ``min_by`` so that a hot key is combined map-side
    instead of being sorted whole in one task, as a window would.
    """
    others = [c for c in df.columns if c != key]
    picked = F.min_by(F.struct(*others), F.col(order)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, "_row.*")


# --------------------------------------------------------------------------- document parts
def encounter_header(profile: DocumentProfile = DEFAULT_PROFILE) -> dict:
    """Root metadata and coded constants of an encounter document."""
    return dict(
        _type="COMPOSITION", name=_text(profile.name),
        archetype_details=_details(T.ENCOUNTER_ARCHETYPE, profile, profile.template_id),
        language=_code("ISO_639-1", profile.language),
        territory=_code("ISO_3166-1", profile.territory),
        category=_coded(profile.category[0], "openehr", profile.category[1]),
        composer=_mk(T.COMPOSER, _type="PARTY_IDENTIFIED", name=profile.composer),
        archetype_node_id=T.ENCOUNTER_ARCHETYPE)


def encounter_context(admit: Column, discharge: Column,
                      profile: DocumentProfile = DEFAULT_PROFILE) -> Column:
    """Event context: start = admit, end = discharge, else admit."""
    return _mk(T.CONTEXT, _type="EVENT_CONTEXT",
               start_time=_text(iso_seconds(admit), "DV_DATE_TIME"),
               end_time=_text(iso_seconds(F.coalesce(discharge, admit)), "DV_DATE_TIME"),
               setting=_coded(profile.setting[0], "openehr", profile.setting[1]))


def episode_entry(adm: dict, profile: DocumentProfile = DEFAULT_PROFILE) -> Column:
    """Episode-of-care entry: episode id and admission date, four optional elements."""
    def opt(cond, node, label, kind, value):
        return F.when(cond, _element(T.ITEM, node, label, kind, value))

    items = F.array_compact(F.array(
        _element(T.ITEM, "at0014", "Episode ID", "DV_IDENTIFIER",
                 adm["admission_id"].cast("string"), as_id=True),
        _element(T.ITEM, "at0004", "Admission date", "DV_DATE_TIME", iso_seconds(adm["admit_time"])),
        opt(_present(adm["admission_type"]), "at0008", "Reason for admission", "DV_TEXT",
            adm["admission_type"]),
        opt(_present(adm["admission_location"]), "at0007", "Source category", "DV_TEXT",
            adm["admission_location"]),
        opt(adm["discharge_time"].isNotNull(), "at0002", "Separation date", "DV_DATE_TIME",
            iso_seconds(adm["discharge_time"])),
        opt(_present(adm["discharge_location"]), "at0003", "Destination category", "DV_TEXT",
            adm["discharge_location"]),
    ))
    data = _mk(T.ENTRY_DATA, _type="ITEM_TREE", name=_text("Item tree"),
               archetype_node_id="at0001", items=items)
    return _mk(T.ENTRY, **_entry_common(profile, T.EPISODE_ARCHETYPE, "ADMIN_ENTRY",
                                        "Episode of care - institution"),
               provider=_mk(T.PARTY, _type="PARTY_SELF"), data=data)


def lab_observation(labs: Column, admit: Column,
                    profile: DocumentProfile = DEFAULT_PROFILE) -> Column:
    """Lab observation with one interval event per nested lab; null without labs."""
    def event(lab):
        items = F.array_compact(F.array(
            _element(T.ITEM, "at0005", "Test name", "DV_TEXT", lab_test_name(lab["lab_item_id"])),
            F.when(lab["conclusion"].isNotNull(),
                   _element(T.ITEM, "at0057", "Conclusion", "DV_TEXT", lab["conclusion"]))))
        return _mk(T.EVENT, _type="INTERVAL_EVENT", name=_text("Any event"),
                   time=_text(lab["time"], "DV_DATE_TIME"),
                   data=_mk(T.TREE, _type="ITEM_TREE", name=_text("Tree"),
                            archetype_node_id="at0003", items=items),
                   width=_text(profile.event_width, "DV_DURATION"),
                   math_function=_coded(profile.math_function[0], "openehr",
                                        profile.math_function[1]),
                   archetype_node_id="at0002")

    data = _mk(T.ENTRY_DATA, name=_text("Event Series"), origin=_text(iso_seconds(admit),
                                                                      "DV_DATE_TIME"),
               archetype_node_id="at0001", events=F.transform(labs, event))
    entry = _mk(T.ENTRY, **_entry_common(profile, T.LAB_ARCHETYPE, "OBSERVATION",
                                         "Laboratory test result"), data=data)
    return F.when(F.coalesce(F.size(labs), F.lit(0)) > 0, entry)


def medication_instruction(orders: Column, profile: DocumentProfile = DEFAULT_PROFILE) -> Column:
    """Medication instruction with one activity per nested order; null without orders."""
    def activity(o):
        times = F.array_compact(F.array(
            F.when(o["start"].isNotNull(), _element(T.LEAF, "at0012", "Order start date/time",
                                                    "DV_DATE_TIME", o["start"])),
            F.when(o["stop"].isNotNull(), _element(T.LEAF, "at0013", "Order stop date/time",
                                                   "DV_DATE_TIME", o["stop"]))))
        cluster = _mk(T.ITEM, _type="CLUSTER", name=_text("Order details"), items=times,
                      archetype_node_id="at0113")
        items = F.array_compact(F.array(
            _element(T.ITEM, "at0070", "Medication item", "DV_TEXT", o["drug"]),
            F.when(_present(o["route"]), _element(T.ITEM, "at0091", "Route", "DV_TEXT", o["route"])),
            F.when(_present(o["directions"]), _element(T.ITEM, "at0009",
                                                       "Overall directions description",
                                                       "DV_TEXT", o["directions"])),
            F.when(F.size(times) > 0, cluster)))
        return _mk(T.ACTIVITY, _type="ACTIVITY", name=_text("Order"),
                   description=_mk(T.TREE, _type="ITEM_TREE", name=_text("Tree"),
                                   archetype_node_id="at0002", items=items),
                   timing=_mk(T.PARSABLE, _type="DV_PARSABLE", value=o["timing"],
                              formalism="timing"),
                   action_archetype_id="/.*/", archetype_node_id="at0001")

    entry = _mk(T.ENTRY, **_entry_common(profile, T.MEDICATION_ARCHETYPE, "INSTRUCTION",
                                         "Medication order"),
                narrative=_text("Medication order"), activities=F.transform(orders, activity))
    return F.when(F.coalesce(F.size(orders), F.lit(0)) > 0, entry)


def attach_children(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Each admission with its nested labs and orders; none gives an empty list and count 0.

    Children are aggregated before joining, so labs and orders never multiply.
    """
    nested_labs = nest_labs(labs)
    nested_rx = nest_prescriptions(prescriptions)
    out = (admissions.join(nested_labs, "admission_id", "left")
           .join(nested_rx, "admission_id", "left"))
    return (out.withColumn("labs", F.coalesce("labs", F.array().cast(nested_labs.schema["labs"].dataType)))
            .withColumn("orders", F.coalesce("orders",
                                             F.array().cast(nested_rx.schema["orders"].dataType)))
            .withColumn("n_labs", F.coalesce("n_labs", F.lit(0)).cast("long"))
            .withColumn("n_meds", F.coalesce("n_meds", F.lit(0)).cast("long")))


def build_compositions(admissions: DataFrame, labs: DataFrame, prescriptions: DataFrame,
                       profile: DocumentProfile = DEFAULT_PROFILE) -> DataFrame:
    """One encounter document per admission id (its first row in source order).

    Output: admission_id, patient_id, document (struct), n_labs, n_meds.
    Entries are ordered episode, labs, orders; the lab and order entries are
    left out when the admission has none.
    """
    first = first_per_key(admissions, "admission_id") if ORD in admissions.columns else admissions
    joined = attach_children(first, labs, prescriptions)
    adm = {c: F.col(c) for c in joined.columns}
    content = F.array_compact(F.array(
        episode_entry(adm, profile),
        lab_observation(F.col("labs"), F.col("admit_time"), profile),
        medication_instruction(F.col("orders"), profile)))
    document = _mk(T.DOCUMENT, **encounter_header(profile),
                   context=encounter_context(F.col("admit_time"), F.col("discharge_time"), profile),
                   content=content)
    return joined.select("admission_id", "patient_id", document.alias("document"),
                         "n_labs", "n_meds")


def composition_json(document) -> Column:
    """Document struct to its JSON text; null fields are left out."""
    return F.to_json(document)


def parse_composition(text, schema: StructType = T.DOCUMENT) -> Column:
    """Document JSON text to a struct of ``schema`` (a full or a narrowed document type)."""
    return F.from_json(text, schema)
