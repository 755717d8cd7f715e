"""Chat formatting: records of any known layout become turns, and turns become marked-up training text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.llm.frames import column

TURNS = "array<struct<role:string,text:string>>"
#: Names that other layouts give to the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Strings that tokenizers read as commands.  Inside texts they get a backslash.
CONTROL = r"</?s>|\[/?INST\]|<</?SYS>>|<\|[A-Za-z0-9_]+\|>"


@dataclass(frozen=True)
class Layout:
    """How records of one shape hold their turns.

    ``example`` is a record with all its fields; its nested field paths select
    the layout.  ``each`` is the path of a list of turns with the fields
    ``role`` and ``text`` inside; without it ``turns`` names the fields of each
    role, in order.  Several fields of one turn are joined by blank lines.
    """

    example: str
    each: str | None = None
    role: str = "$.role"
    text: str = "$.content"
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = {
    "messages": Layout('{"messages": [{"role": "", "content": ""}]}', "$.messages"),
    "speakers": Layout('{"conversations": [{"from": "", "value": ""}]}', "$.conversations", "$.from", "$.value"),
    "authored": Layout('{"mapping": [{"message": {"author": {"role": ""}, "content": {"text": ""}}}]}', "$.mapping",
                       "$.message.author.role", "$.message.content.text"),
    "message": Layout('{"role": "", "content": ""}', "$"),
    "prompt": Layout('{"prompt": ""}', turns=(("user", ("$.prompt",)),)),
    "completion": Layout('{"completion": ""}', turns=(("assistant", ("$.completion",)),)),
    "prompt and completion": Layout('{"prompt": "", "completion": ""}', turns=(
        ("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    "instruction": Layout('{"instruction": "", "output": ""}', turns=(
        ("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    "instruction and input": Layout('{"instruction": "", "input": "", "output": ""}', turns=(
        ("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    "question": Layout('{"system": "", "question": "", "response": ""}', turns=(
        ("system", ("$.system",)), ("user", ("$.question",)), ("assistant", ("$.response",)))),
}


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths, whatever the types and the order of its fields."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z][A-Z0-9(), ]*(?=[,>])", ""))


def _canonical(role: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.coalesce(F.element_at(names, F.lower(role)), role)


def _turns(record: Column, layout: Layout) -> Column:
    if layout.each:
        items = (F.array(record) if layout.each == "$"
                 else F.variant_get(record, layout.each, "array<variant>"))
        return F.transform(items, lambda x: F.struct(
            _canonical(F.variant_get(x, layout.role, "string")).alias("role"),
            F.variant_get(x, layout.text, "string").alias("text")))
    return F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *(
        F.nullif(F.variant_get(record, path, "string"), F.lit("")) for path in paths)).alias("text"))
        for role, paths in layout.turns))


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict[str, Layout] = LAYOUTS,
                    keep: list[str] | None = None) -> DataFrame:
    """Return one row per turn of each record: ``layout, position, role, text``.

    ``record`` holds JSON text.  The hash of its nested field paths selects the
    declarative mapping of a known layout.  A record that is null, no JSON or of
    an unknown layout gives one row with null in all these columns, so nothing
    is lost unseen.  ``keep`` names the other columns to return (default: all).
    """
    new = ("layout", "position", "role", "text")
    kept = [c for c in records.columns if c.lower() not in (*new, record.lower()) and (keep is None or c in keep)]
    known = (records.select(*map(column, kept), F.try_parse_json(column(record)).alias("__record"))
             .withColumn("__print", fingerprint(F.col("__record"))))
    layout = turns = None
    for name, x in layouts.items():
        same = F.col("__print") == fingerprint(F.parse_json(F.lit(x.example)))
        made = _turns(F.col("__record"), x).cast(TURNS)
        layout = F.when(same, F.lit(name)) if layout is None else layout.when(same, F.lit(name))
        turns = F.when(same, made) if turns is None else turns.when(same, made)
    return (known.select(*map(column, kept), layout.alias("layout"), F.posexplode_outer(turns).alias("position", "__turn"))
            .select(*map(column, kept), "layout", "position", "__turn.role", "__turn.text"))


def escaped(text: Column) -> Column:
    """The text with a backslash more before each control string; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"(\\*)({CONTROL})", r"\\$1$2")


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(rf"\\(\\*)({CONTROL})", r"\1\2", text)


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    r"""Replace each turn's role and text by ``formatted, loss_start, loss_length``.

    A turn reads ``<s>role\ntext\n</s>``; a conversation is the concatenation of
    its turns.  Control strings inside a text are escaped, so that only the
    template's own marks remain, and :func:`read_turn` gives back the exact
    text.  The loss covers the texts of the assistant: ``loss_length`` code
    points from ``loss_start`` on, 0 for other roles.
    """
    name = F.replace(F.replace(F.coalesce(column(role), F.lit("")), F.lit("\\"), F.lit("\\\\")),
                     F.lit("\n"), F.lit("\\n"))
    kept = [c for c in turns.columns if c.lower() not in
            (role.lower(), text.lower(), "formatted", "loss_start", "loss_length")]
    return (turns.select(*map(column, kept), escaped(name).alias("__role"), escaped(column(text)).alias("__text"),
                         (F.coalesce(column(role), F.lit("")) == "assistant").alias("__loss"))
            .select(*map(column, kept),
                    F.concat(F.lit("<s>"), "__role", F.lit("\n"), "__text", F.lit("\n</s>")).alias("formatted"),
                    (F.length("__role") + 4).cast("long").alias("loss_start"),
                    F.when(F.col("__loss"), F.length("__text")).otherwise(0).cast("long").alias("loss_length")))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted.removeprefix("<s>").removesuffix("\n</s>").partition("\n")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role)), unescaped(text)


def _ordered(formatted: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    return (formatted.repartition(column(key))
            .sortWithinPartitions(column(key), *(column(c).asc_nulls_last() for c in order)))


def conversation_digests(formatted: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Read every formatted conversation back and return one row of digests for it.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for each
    turn; ``loss_chars`` and ``loss_sha256`` of all text under the loss mask;
    ``formatted_chars``.  Turns stream through in the order of the columns
    ``order`` (nulls last), so a conversation of any length needs little memory.
    """
    def run(batches):
        last, state = None, None

        def result():
            n, turns, chars, loss, total = state
            return last, n, turns.hexdigest(), chars, loss.hexdigest(), total

        for batch in batches:
            done = []
            for k, piece, start, length in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if state is None or k != last:
                    if state is not None:
                        done.append(result())
                    last, state = k, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                under_loss = unescaped(piece[start:start + length])
                state[2] += len(under_loss)
                state[3].update(under_loss.encode())
                state[4] += len(piece)
            yield _batch(done)
        if state is not None:
            yield _batch([result()])

    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def _batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    pieces = _ordered(formatted, key, order).select(column(key).cast("long"), "formatted", "loss_start", "loss_length")
    made = pieces.mapInArrow(run, "key long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long")
    return made.withColumnRenamed("key", key)


def conversations(formatted: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per conversation: its whole ``formatted`` text and ``loss`` as ``start, length`` spans.

    For conversations that fit a row; longer ones stay as the turns of :func:`format_turns`.
    """
    place = [F.struct(column(c).isNull().alias("missing"), column(c).alias("value")).alias(f"o{i}")
             for i, c in enumerate(order)]
    gathered = formatted.groupBy(column(key)).agg(F.sort_array(F.collect_list(
        F.struct(*place, "formatted", "loss_start", "loss_length"))).alias("turns"))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda done, t: F.struct(
        (done.at + F.length(t.formatted)).alias("at"),
        F.when(t.loss_length > 0, F.concat(done.spans, F.array(F.struct(
            (done.at + t.loss_start).alias("start"), t.loss_length.alias("length"))))).otherwise(done.spans)
        .alias("spans")), lambda done: done.spans)
    return gathered.select(column(key), F.array_join(F.transform("turns", lambda t: t.formatted), "").alias("formatted"),
                           spans.alias("loss"))
