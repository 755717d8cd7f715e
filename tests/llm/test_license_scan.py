from clinispark.llm import license_scan
from clinispark.llm.license_texts import KNOWN, POSSIBLE, RULES, SENTENCES, TITLES, sentence_id
from tests.llm.rows import documents, empty, frame


def wrapped(names, mark, width=9):
    """Licence sentences as a comment block with a few words in each line."""
    words = " ".join(SENTENCES[n] + "." for n in names).split(" ")
    return "\n".join(mark + " ".join(words[i:i + width]) for i in range(0, len(words), width))


def test_sequences_of_sentences():
    found = lambda text: [x for x, *_ in license_scan.licenses(text)[0]]
    mit = ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]
    assert found("Copyright (c) 2001 A Person\n\n" + wrapped(mit, " * ")) == ["MIT"]
    two = ["bsd-grant", "bsd-source", "bsd-binary"]
    assert found(wrapped(two, "# ") + "\n\n" + wrapped([*two, "bsd-endorsement"], "")) == ["BSD-2-Clause", "BSD-3-Clause"]
    assert license_scan.licenses(wrapped(["mit-warranty"], "")) == ([], ["mit-warranty"])
    assert found("SPDX-License-Identifier: Apache-2.0\nint x;") == ["Apache-2.0"]


def test_notices():
    name = lambda text: (sentence_id(" ".join(license_scan.words(text))) or "").removeprefix("notice ")
    assert name("This work is licensed under the GNU General Public License, version 3.") == "GPL-3.0-only"
    assert name("Distributed under the terms of the MIT license") == "MIT"
    assert name("Text is available under the Creative Commons Attribution-ShareAlike License 3.0") == "CC-BY-SA-3.0"
    assert name("This is not released under the MIT License") == ""
    assert name("He was licensed under an old law") == ""
    assert name("No part of this large and very old work is released under the MIT License") == ""
    assert name("The tool was once, many years ago, released under the MIT License") == ""
    assert name("The tool was written by two people and is released under the MIT License") == "MIT"


def test_every_known_sentence_can_be_found():
    assert all(POSSIBLE.search(k) and license_scan.known_sentences(k) for k in KNOWN)
    assert {s for _, rule in RULES for s in rule if not s.startswith(("notice", "title"))} <= set(SENTENCES)


#: How some full licence texts begin.
OPENINGS = {
    "Apache-2.0": """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.
""",
    "GPL-3.0-only": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
""",
    "MPL-2.0": """Mozilla Public License Version 2.0
==================================

1. Definitions
--------------

1.1. "Contributor"
    means each individual or legal entity that creates, contributes to
    the creation of, or owns Covered Software.
""",
    "CC0-1.0": """Creative Commons Legal Code

CC0 1.0 Universal

Statement of Purpose

The laws of most jurisdictions throughout the world automatically confer
exclusive Copyright and Related Rights (defined below) upon the creator
and subsequent owner(s) (each and all, an "owner") of an original work of
authorship and/or a database (each, a "Work").
""",
}


def test_full_texts_are_known_by_their_opening():
    for name, text in OPENINGS.items():
        assert [x for x, *_ in license_scan.licenses(text)[0]] == [name]
    for title in TITLES:  # a title alone is only a mention
        assert license_scan.licenses(f"See also:\n\n{title}\n\nand more.")[0] == []
    header = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy */"
    assert [x for x, *_ in license_scan.licenses(header)[0]] == ["MPL-2.0"]


def test_endorsement_clause_with_any_name():
    for owner in ("Example Inc.", "the University of Somewhere, Elsewhere", "the copyright holder", "ACME"):
        clause = SENTENCES["bsd-endorsement"].replace("the copyright holder", owner)
        text = wrapped(["bsd-grant", "bsd-source", "bsd-binary"], "# ") + "\n# " + clause + "."
        assert [x for x, *_ in license_scan.licenses(text)[0]] == ["BSD-3-Clause"], owner


def test_notices_without_the_word_licence(spark):
    texts = {"Released under CC BY 4.0.": ["CC-BY-4.0"], "Distributed under GPL v3.": ["GPL-3.0-only"],
             "Shared subject\nto CC BY-SA 4.0.": ["CC-BY-SA-4.0"], "Provided according to the MPL 2.0.": ["MPL-2.0"],
             "The source code and documentation of this project are released under the MIT License": ["MIT"],
             "The code, " + "the text, " * 99 + "all are released under GPL v3.": ["GPL-3.0-only"]}
    made = license_scan.with_licenses(frame(spark, [(i, t, *[None] * 5) for i, t in enumerate(texts)]))
    assert {r.text: r.licenses for r in made.collect()} == texts


def test_documents(spark):
    rows = documents() + [(900, "é.\nReleased under the MIT License.\nMore text", *[None] * 5),
                          (901, "x" * 5000 + "\n\nLicensed under CC BY-NC 4.0.", *[None] * 5)]
    made = license_scan.with_licenses(frame(spark, rows))
    texts = {i: t for i, t, *_ in rows}
    got = {r.doc_id: [(s.license, texts[r.doc_id][s.start:s.start + s.length]) for s in r.license_spans]
           for r in made.collect()}
    assert len(got) == len(rows)
    assert {k: v for k, v in got.items() if v} == {900: [("MIT", "Released under the MIT License.")],
                                                   901: [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.")]}
    assert license_scan.with_licenses(empty(spark)).collect() == []
