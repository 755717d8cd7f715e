"""Template conformance of stored documents.

The template is given as a constraint table: per archetype, the allowed
node ids under each parent node, their reference-model type, occurrence
bounds and, for coded nodes, the required code.  All rules concern one
document, so each is checked where it is read, without a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinispark.operators.extract import ELEMENT_SCHEMA, each_part, parsed_documents
from clinispark.schemas import (
    DOCUMENT,
    ENCOUNTER_ARCHETYPE,
    ENCOUNTER_TEMPLATE,
    LAB_ARCHETYPE,
    MEDICATION_ARCHETYPE,
    prune,
)
from clinispark.sources.store import template_documents


def missing_mandatory_nodes(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """Lab events and activities lacking a node the template requires exactly once.

    One row per lab event whose data holds a number of 'at0005' (Test name)
    elements other than 1, per lab event without a time value, and per
    activity whose description holds a number of 'at0070' (Medication item)
    elements other than 1.  Positions are 0-based.
    """
    docs = parsed_documents(store, template_id, schema=ELEMENT_SCHEMA)
    entries = each_part(docs, "_doc.content", "entry_pos", "entry", "composition_id")

    def count_node(items, node):
        return F.size(F.filter(F.coalesce(items, F.array()),
                               lambda i: i["archetype_node_id"] == node))

    def finding(k, node, n):
        return F.struct(k.cast("int").alias("child_pos"), F.lit(node).alias("node"),
                        n.cast("int").alias("n_found"))

    is_lab = F.col("entry.archetype_node_id") == LAB_ARCHETYPE
    is_med = F.col("entry.archetype_node_id") == MEDICATION_ARCHETYPE
    lab_findings = F.flatten(F.transform(
        F.coalesce(F.col("entry.data.events"), F.array()),
        lambda ev, k: F.array(
            F.when(count_node(ev["data"]["items"], "at0005") != 1,
                   finding(k, "at0005", count_node(ev["data"]["items"], "at0005"))),
            F.when(ev["time"]["value"].isNull(), finding(k, "time", F.lit(0))))))
    med_findings = F.transform(
        F.coalesce(F.col("entry.activities"), F.array()),
        lambda ac, k: F.when(count_node(ac["description"]["items"], "at0070") != 1,
                             finding(k, "at0070", count_node(ac["description"]["items"], "at0070"))))
    findings = F.when(is_lab, lab_findings).when(is_med, med_findings)
    return (entries.select("composition_id", F.col("entry_pos").cast("int"),
                           F.explode(F.array_compact(findings)).alias("f"))
            .select("composition_id", "entry_pos", "f.child_pos", "f.node", "f.n_found"))


# --------------------------------------------------------------------------- whole template
def _texts(prefix: str) -> list[str]:
    return [f"{prefix}.{f}" for f in ("_type", "archetype_node_id", "name.value", "value._type", "value.value", "value.id")]


#: What the template says something about; the rest of a document is not parsed.
NODE_SCHEMA = prune(DOCUMENT, [
    "category._type", "category.defining_code.code_string",
    *(f"content.{f}" for f in ("_type", "archetype_node_id", "name.value", "data.archetype_node_id",
                               "activities._type", "activities.archetype_node_id", "activities.name.value",
                               "activities.description.archetype_node_id", "data.events._type",
                               "data.events.archetype_node_id", "data.events.name.value", "data.events.time._type",
                               "data.events.time.value", "data.events.data.archetype_node_id")),
    *(p for tree in ("data", "data.events.data", "activities.description")
      for p in _texts(f"content.{tree}.items") + _texts(f"content.{tree}.items.items"))])
NODE = ("node_id", "kind", "label", "has_value", "value")
RULE = "node_id: string, rm_type: string, occ_min: int, occ_max: int, code: string"


class TemplateRules:
    """The constraints of one template as maps that expressions look up: by archetype, and by it and a parent node.

    A template has at most a few thousand nodes, however many documents use it.
    """

    def __init__(self, constraints: DataFrame, template_id: str):
        rows = constraints.where(F.col("template_id") == template_id).collect()
        below: dict[str, dict[str, list]] = {}
        for r in rows:
            below.setdefault(r.archetype_id, {}).setdefault(r.parent_node, []).append(r)
        self._rules = {f"{a} {parent}": [{f: r[f] for f in ("node_id", "rm_type", "occ_min", "occ_max", "code")} for r in found]
                       for a, parents in below.items() for parent, found in parents.items()}
        self._events, self._items = {}, {}
        for archetype, parents in below.items():
            # Parts that hold events or elements are parents without being nodes themselves.
            nodes = {r.node_id for found in parents.values() for r in found}
            for parent in (p for p in parents if p not in nodes and p != "activities"):
                holds_events = any((r.rm_type or "").endswith("EVENT") for r in parents[parent])
                (self._events if holds_events else self._items).setdefault(archetype, parent)
        self._with_activities = [a for a, parents in below.items() if "activities" in parents]

    @staticmethod
    def _map(values: dict, dtype: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"map<string, {dtype}>")

    def of(self, archetype: Column, parent: Column) -> Column:
        """Rules of the nodes under a parent; none gives an empty array."""
        found = self._map(self._rules, f"array<struct<{RULE}>>")
        return F.coalesce(F.try_element_at(found, F.concat_ws(" ", archetype, parent)), F.array())

    def events_node(self, archetype: Column) -> Column:
        return F.try_element_at(self._map(self._events, "string"), archetype)

    def items_node(self, archetype: Column) -> Column:
        return F.try_element_at(self._map(self._items, "string"), archetype)

    def has_activities(self, archetype: Column) -> Column:
        return F.coalesce(archetype.isin(self._with_activities), F.lit(False))


def _node(*values) -> Column:
    return F.struct(*(v.alias(n) for v, n in zip(values, NODE, strict=True)))


def _nodes(parts: Column, elements: bool = False) -> Column:
    """Entries, events, activities or elements as nodes; an absent list has none."""
    def node(part):
        if not elements:
            return _node(part["archetype_node_id"], part["_type"], part["name"]["value"], F.lit(False),
                         F.lit(None).cast("string"))
        is_element = F.coalesce(part["_type"] == "ELEMENT", F.lit(False))
        return _node(part["archetype_node_id"], F.when(is_element, part["value"]["_type"]).otherwise(part["_type"]),
                     part["name"]["value"], is_element, F.coalesce(part["value"]["value"], part["value"]["id"]))
    return F.coalesce(F.transform(parts, node), F.array())


def _parent(entry, child, archetype, parent, nodes) -> Column:
    return F.struct(entry.cast("int").alias("entry_pos"), child.cast("int").alias("child_pos"),
                    archetype.alias("archetype"), parent.alias("parent_node"), nodes.alias("nodes"))


def _item_parents(entry, child, archetype, tree, expected) -> Column:
    """An item tree and its clusters as parents; a tree that is missing counts as ``expected``, without items."""
    clusters = F.coalesce(F.filter(tree["items"], lambda i: i["_type"] == "CLUSTER"), F.array())
    own = _parent(entry, child, archetype, F.coalesce(tree["archetype_node_id"], expected), _nodes(tree["items"], True))
    return F.concat(F.array(own), F.transform(clusters, lambda c: _parent(
        entry, child, archetype, c["archetype_node_id"], _nodes(c["items"], True))))


def _entry_parents(entry: Column, k: Column, rules: TemplateRules) -> Column:
    """All parents inside one entry, each with its nodes."""
    archetype, data = entry["archetype_node_id"], entry["data"]
    for_events, for_items = rules.events_node(archetype), rules.items_node(archetype)
    activities, events = F.coalesce(entry["activities"], F.array()), F.coalesce(data["events"], F.array())

    def event_parents(event, j):
        time = _node(F.lit("time"), event["time"]["_type"], F.lit("time"), F.lit(True), event["time"]["value"])
        at_event = _parent(k, j, archetype, event["archetype_node_id"],
                           F.array_compact(F.array(F.when(event["time"].isNotNull(), time))))
        return F.concat(F.array(at_event), _item_parents(k, j, archetype, event["data"], for_items))

    of_activities = F.concat(
        F.array(_parent(k, F.lit(None), archetype, F.lit("activities"), _nodes(activities))),
        F.flatten(F.transform(activities, lambda a, j: _item_parents(k, j, archetype, a["description"], for_items))))
    of_events = F.concat(
        F.array(_parent(k, F.lit(None), archetype, F.coalesce(data["archetype_node_id"], for_events), _nodes(events))),
        F.flatten(F.transform(events, event_parents)))
    has_activities = rules.has_activities(archetype)
    return F.concat(
        F.when(has_activities | entry["activities"].isNotNull(), of_activities).otherwise(F.array()),
        F.when(for_events.isNotNull() | data["events"].isNotNull(), of_events)
        .when(data.isNotNull() | ~has_activities, _item_parents(k, F.lit(None), archetype, data, for_items)).otherwise(F.array()))


def _finding(entry, child, node, rule, expected, found) -> Column:
    names = ("entry_pos", "child_pos", "node_id", "rule", "expected", "found")
    kinds = ("int", "int", "string", "string", "string", "string")
    return F.struct(*(v.cast(t).alias(n) for v, t, n in zip(
        (entry, child, node, F.lit(rule), expected, found), kinds, names, strict=True)))


def _findings(rules: Column) -> Column:
    """Findings of one parent: each node by itself, then how often each node of the template occurs."""
    nodes, child = F.col("nodes"), F.col("child_pos")
    is_content = (F.col("archetype") == ENCOUNTER_ARCHETYPE) & (F.col("parent_node") == "content")

    def of_node(n, i):
        rule = F.get(F.filter(rules, lambda r: r["node_id"] == n["node_id"]), 0)
        at = (F.when(is_content, i).otherwise(F.col("entry_pos")), child, n["node_id"])
        known = rule.isNotNull()
        return F.array(
            F.when(~known, _finding(*at, "unknown_node", F.lit(None), n["label"])),
            F.when(known & ~n["kind"].eqNullSafe(rule["rm_type"]), _finding(*at, "wrong_type", rule["rm_type"], n["kind"])),
            F.when(known & n["has_value"] & n["value"].isNull(), _finding(*at, "null_value", F.lit(None), F.lit(None))),
            F.when(rule["code"].isNotNull() & ~n["value"].eqNullSafe(rule["code"]),
                   _finding(*at, "wrong_code", rule["code"], n["value"])))

    def of_rule(r):
        n = F.size(F.filter(nodes, lambda x: x["node_id"] == r["node_id"]))
        at = (F.col("entry_pos"), child, r["node_id"])
        return F.array(F.when(n < F.coalesce(r["occ_min"], F.lit(0)), _finding(*at, "too_few", r["occ_min"], n)),
                       F.when(n > r["occ_max"], _finding(*at, "too_many", r["occ_max"], n)))

    return F.array_compact(F.concat(F.flatten(F.transform(nodes, of_node)), F.flatten(F.transform(rules, of_rule))))


def conformance_violations(store: DataFrame, constraints: DataFrame,
                           template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """Violations of the template by stored documents of ``template_id``.

    Rules: ``unknown_node`` (no constraint for the node's archetype, parent
    and node id), ``wrong_type`` (type differs from the constraint's
    reference-model type), ``null_value`` (a value node without a value),
    ``wrong_code`` (a coded node with another code), ``too_many`` and
    ``too_few`` (occurrences of a node under one parent; parts that a document
    lacks altogether count as parents without children), ``unreadable`` (no
    JSON object).  Each document is parsed once and taken apart into parents
    with their nodes, without a shuffle.  What lies in a cluster inside another
    cluster is not looked at; the inner cluster itself is.
    """
    rules = TemplateRules(constraints, template_id)
    corrupt = StructType([*NODE_SCHEMA, StructField("_corrupt_record", StringType())])
    docs = (template_documents(store, template_id)
            .select("composition_id", "composition", F.from_json("composition", corrupt).alias("_doc")))
    text = F.col("composition")
    # Single fields of another type are null, but leave the document readable.
    broken = F.when(F.col("_doc._corrupt_record").isNotNull(), F.try_parse_json(text).isNull()).otherwise(F.lit(False))
    readable = text.isNotNull() & F.ltrim(text).startswith("{") & ~broken

    content, category = F.coalesce("_doc.content", F.array()), F.col("_doc.category")
    top = F.array_compact(F.array(
        F.when(F.size(content) > 0, _node(F.lit("content"), F.lit("ENTRY"), F.lit("content"), F.lit(False),
                                          F.lit(None).cast("string"))),
        F.when(category.isNotNull(), _node(F.lit("category"), category["_type"], F.lit("category"), F.lit(True),
                                           category["defining_code"]["code_string"]))))
    encounter = F.lit(ENCOUNTER_ARCHETYPE)
    parents = F.concat(F.array(_parent(F.lit(None), F.lit(None), encounter, F.lit("/"), top),
                               _parent(F.lit(None), F.lit(None), encounter, F.lit("content"), _nodes(content))),
                       F.flatten(F.transform(content, lambda e, k: _entry_parents(e, k, rules))))
    unreadable = F.array(_parent(F.lit(None), F.lit(None), F.lit(None).cast("string"), F.lit("/"), _nodes(content)))
    taken = docs.select("composition_id", F.inline_outer(F.when(readable, parents).otherwise(unreadable)))
    found = F.when(F.col("archetype").isNull() & (F.col("parent_node") == "/"),
                   F.array(_finding(F.lit(None), F.lit(None), F.lit(None), "unreadable", F.lit(None), F.lit(None)))).otherwise(
        _findings(rules.of(F.col("archetype"), F.col("parent_node"))))
    return (taken.select("composition_id", "parent_node", F.explode_outer(found).alias("f")).where("f is not null")
            .select("composition_id", "f.entry_pos", "f.child_pos", "parent_node", "f.node_id", "f.rule", "f.expected",
                    "f.found"))
