"""A small HTML reader: elements, subtree hashes and text blocks of a page, in one pass."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

import xxhash

#: A comment, a start or end tag, or another declaration.  What is never closed runs to the end.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain characters, not shown as page text.
RAW = {name: re.compile(f"</{name}", re.I)
       for name in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
#: Elements that start and end a text block of their own.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "search section summary table tbody td tfoot th thead tr ul".split())
#: Elements with a hash of their own; the others count as part of the one around them.
HASHED = BLOCK - frozenset("caption dd dt h1 h2 h3 h4 h5 h6 hr li option p td th tr".split())
#: A start tag ends an open element of these names, unless one of the second kind lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
        "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"),
        "option": ("option", "select")}
ENDS = {name: (frozenset(a.split()), frozenset(b.split())) for name, (a, b) in ENDS.items()}


def attributes(text: str) -> dict[str, str]:
    """Attribute values of a start tag by lower-case name."""
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(text)}


def one_line(text: str) -> str:
    """The text trimmed, with one space for each run of white space."""
    return " ".join(lines(text.replace("\n", " ")))


def lines(text: str) -> list[str]:
    """The lines of a text that hold any, each trimmed and with one space for each run of white space."""
    for c in "\t\x0b\x0c\r":
        if c in text:
            text = text.replace(c, " ")
    found = [x.strip(" ") for x in text.split("\n")]
    return [" ".join(filter(None, x.split(" "))) if "  " in x else x for x in found if x]


class Tree:
    """The elements of a page in page order; element 0 stands for the whole page.

    ``digests`` hashes each element of a ``HASHED`` name with all it contains,
    comments and scripts left out.  ``lengths`` counts its characters, and
    ``pieces`` holds the page's text as ``(element, text)``, with ``None``
    between two blocks.
    """

    def __init__(self, html: str):
        self.names, self.tags, self.parents = [""], [""], [0]
        self.digests, self.lengths = [0], [0]
        self.pieces: list[tuple[int, str | None]] = []
        self._stack, self._parts, self._open = [0], [[]], Counter()
        self._read(html)
        while self._stack:
            self._end()

    def _read(self, html: str) -> None:
        at = 0
        while (start := html.find("<", at)) >= 0:
            self._text(html[at:start])
            found = MARKUP.match(html, start)
            if not found:  # a lone "<" is text
                self._text("<")
                at = start + 1
                continue
            at = found.end()
            if found[2]:
                name = found[2].lower()
                if found[1]:
                    self._end_tag(name)
                elif name in RAW:
                    end = RAW[name].search(html, at)
                    at = end.start() if end else len(html)
                    self._start_tag(name, found[3])
                else:
                    self._start_tag(name, found[3])
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            top = self._stack[-1]
            self.pieces.append((top, text))
            self.lengths[top] += len(text)
            self._parts[-1].append(text)

    def _start_tag(self, name: str, tag: str) -> None:
        block = name in BLOCK
        if block:
            if self._open["p"]:
                self._end_tag("p")
            if name in ENDS:
                self._end_siblings(*ENDS[name])
            self.pieces.append((0, None))
        if name in VOID:
            if name == "br":
                self.pieces.append((self._stack[-1], " "))
            return
        self._open[name] += 1
        self.parents.append(self._stack[-1])
        self._stack.append(len(self.names))
        if name in HASHED:
            self._parts.append([])
        self._parts[-1] += (name, tag)
        self.names.append(name)
        self.tags.append(tag)
        self.digests.append(0)
        self.lengths.append(0)

    def _end_siblings(self, ended: frozenset[str], border: frozenset[str]) -> None:
        for i in reversed(self._stack):
            name = self.names[i]
            if name in ended:
                self._end_tag(name)
            if name in ended or name in border:
                break

    def _end_tag(self, name: str) -> None:
        if self._open[name]:
            while self.names[self._stack[-1]] != name:
                self._end()
            self._end()
        elif name in BLOCK:
            self.pieces.append((0, None))

    def _end(self) -> None:
        i = self._stack.pop()
        name = self.names[i]
        self._open[name] -= 1
        if name in BLOCK:
            self.pieces.append((0, None))
        if name in HASHED or not i:
            self.digests[i] = xxhash.xxh64_intdigest("\0".join(self._parts.pop()).encode("utf-8", "replace"))
            if i:
                self._parts[-1].append(str(self.digests[i]))
        if i:
            self.lengths[self._stack[-1]] += self.lengths[i]

    def around(self, element: int) -> int:
        """Hash of the nearest hashed element around another."""
        element = self.parents[element]
        while element and self.names[element] not in HASHED:
            element = self.parents[element]
        return self.digests[element]

    def inherited(self, own: list[bool]) -> list[bool]:
        """Per element, whether it or an element around it is marked in ``own``."""
        marked = list(own)
        for i in range(1, len(marked)):
            marked[i] = marked[i] or marked[self.parents[i]]
        return marked

    def text(self, dropped: list[bool], inside: Collection[int] = ()) -> str:
        """The blocks of text inside some elements (default: all), one per line, without the ``dropped`` ones."""
        marked = frozenset(inside)
        within = self.inherited([i in marked for i in range(len(self.names))]) if marked else None
        blocks, block = [], []
        for element, piece in [*self.pieces, (0, None)]:
            if piece is None:
                if block:
                    blocks.append(one_line("".join(block)))
                    block = []
            elif not dropped[element] and (within is None or within[element]):
                block.append(piece)
        return "\n".join(filter(None, blocks))
