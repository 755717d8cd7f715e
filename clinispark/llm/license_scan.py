"""Licence recognition: known sentences, then sequences of them against ordered licence rules."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from clinispark.llm.frames import utf8, with_computed
from clinispark.llm.license_texts import LONGEST, POSSIBLE, RULES, sentence_id, words

#: Abbreviations after which a sentence goes on with a small letter or a number, also behind comment marks.
_GOES_ON = r"(?!(?:(?<=Inc\.)|(?<=Ltd\.)|(?<=Corp\.)|(?<=Co\.)|(?<= v\.))[\s*#/;-]+[a-z0-9])"
#: Where a sentence surely ends: at a stop or semicolon before white space, a colon at a line's end, a blank line.
SENTENCE_END = re.compile(rf"(?<=[.!?;]){_GOES_ON}\s+|(?<=:)[ \t]*\n|\n[ \t\r]*\n")
#: Sentences of other text that may stand between two sentences of one licence.
GAP = 4
SCHEMA = ("licenses array<string>, license_spans array<struct<license:string,start:long,length:long>>, "
          "license_sentences array<string>")


def _sentences(text: str):
    """``start, end`` of each sentence."""
    start = 0
    for m in SENTENCE_END.finditer(text):
        yield start, m.start()
        start = m.end()
    yield start, len(text)


def _joined(lines: list) -> str:
    return " ".join(word for *_, found in lines for word in found)


def _known_in(text: str, start: int, end: int):
    """Known sentences in ``text[start:end]``: all of it, or else runs of its lines, the longest first."""
    lines, at = [], start
    for line in text[start:end].split("\n"):
        found = words(line)
        if found:
            lines.append((at, at + len(line), found))
        at += len(line) + 1
    if not POSSIBLE.search(_joined(lines)):
        return
    first = 0
    while first < len(lines):
        run, ends = [], []
        for _, line_end, found in lines[first:]:
            run += found
            if ends and len(run) > LONGEST + 20:
                break
            ends.append((line_end, len(run)))
        for n in range(len(ends), 0, -1):
            line_end, length = ends[n - 1]
            name = sentence_id(" ".join(run[:length]))
            if name:
                last = first + n
                while first + 1 < last and sentence_id(_joined(lines[first + 1:last])) == name:
                    first += 1  # lines before a notice are no part of it
                yield name, lines[first][0], line_end
                first = last
                break
        else:
            first += 1


def known_sentences(text: str) -> list[tuple[int, str, int, int]]:
    """``ordinal, identifier, start, end`` of every known licence sentence, in order."""
    found = []
    for ordinal, (start, end) in enumerate(_sentences(text)):
        found += [(ordinal, *x) for x in _known_in(text, start, end)]
    return found


def _match(found: list, at: int, rule: tuple[str, ...]) -> list[int] | None:
    """Places of a rule's sentences from ``at`` on, in order and close together.

    Known sentences of other licences may lie between, but none of the rule's own.
    """
    places = [at]
    for name in rule[1:]:
        at = places[-1] + 1
        while at < len(found) and found[at][1] not in rule:
            at += 1
        if at == len(found) or found[at][1] != name or found[at][0] - found[places[-1]][0] > GAP + 1:
            return None
        places.append(at)
    return places


def licenses(text: str) -> tuple[list[tuple[str, int, int]], list[str]]:
    """``license, start, end`` of each licence in the text, and the known sentences that belong to none."""
    found, taken, spans = known_sentences(text), set(), []
    for at, (_, name, start, end) in enumerate(found):
        if at in taken:
            continue
        for license_, rule in RULES:
            places = _match(found, at, rule) if rule[0] == name else None
            if places:
                taken.update(places)
                spans.append((license_, start, found[places[-1]][3]))
                break
        else:
            if name.startswith("notice "):
                taken.add(at)
                spans.append((name.removeprefix("notice "), start, end))
    return spans, [x[1] for i, x in enumerate(found) if i not in taken]


def with_licenses(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the licences that each text states or contains.

    New columns: ``licenses`` (distinct identifiers, sorted), ``license_spans``
    (``license, start, length`` in code points, in text order) and
    ``license_sentences`` (known sentences outside any recognised licence, such
    as a lone warranty clause).  A sentence is normalised to its lower-case words;
    line breaks and comment marks inside it don't matter.  Null and empty texts
    have no licences.  Existing columns of these names are replaced.
    """
    def compute(texts):
        names, spans, rest = [], [], []
        for t in utf8(texts):
            found, other = licenses((t or b"").decode("utf-8", "replace"))
            names.append(sorted({x[0] for x in found}))
            spans.append([{"license": x, "start": s, "length": e - s} for x, s, e in found])
            rest.append(other)
        return names, spans, rest

    return with_computed(documents, [text], compute, SCHEMA, keep)
