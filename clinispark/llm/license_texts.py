"""Known licence sentences, short notices and the order in which licences use them."""

from __future__ import annotations

import re
from itertools import product

WORDS = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: What comes before the licence name in "This work is released under the terms of the ...", in any of its usual forms.
GRANT = (r"\b(?:licensed|licenced|released|distributed|available|published|provided|covered|redistributed|shared) "
         r"(?:to you )?(?:under|subject to|according to) ")
NOTICE = re.compile(rf"^(.* )?{GRANT}(?:the )?(?:terms (?:and conditions )?of )?(.+)$")
#: Words before a notice that deny it; those of the second kind only if no "is" or "are" follows them.
DENIAL = re.compile(r"\b(?:no|nor|none|neither|nothing) |"
                    r"\b(?:not|never|cannot|was|were|formerly|previously) (?!(?:.* )?(?:is|are) (?!not |never |no ))")
SPDX = re.compile(r"^spdx license identifier (.+)$")
FREE_SOFTWARE = re.compile(r"^this [a-z]+ is free software ")
#: Words that don't tell licence names apart.
FILLERS = frozenset("the a an license licence version v international unported generic".split())

SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software",
    "mit-warranty": "The software is provided as is, without warranty of any kind, express or implied, including but "
    "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "mit-liability": "In no event shall the authors or copyright holders be liable for any claim, damages or other "
    "liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the "
    "software or the use or other dealings in the software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": "The software is provided as is and the author disclaims all warranties with regard to this "
    "software including all implied warranties of merchantability and fitness",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission",
    "bsd-warranty": "This software is provided by the copyright holders and contributors as is and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the "
    "License is distributed on an as is basis, without warranties or conditions of any kind, either express or implied",
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but without any warranty",
    "gpl-copy": "You should have received a copy of the GNU General Public License along with this program",
    "apache-definition": "License shall mean the terms and conditions for use, reproduction, and distribution as defined "
    "by Sections 1 through 9 of this document",
    "gnu-verbatim": "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing "
    "it is not allowed",
    "mpl-contributor": "means each individual or legal entity that creates, contributes to the creation of, or owns "
    "Covered Software",
    "cc0-purpose": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and "
    "Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an owner) of an original "
    "work of authorship and/or a database (each, a Work)",
    "notice MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "unlicense-use": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either "
    "in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
}
#: Titles of full licence texts, with what the text is a copy of.
TITLES = {
    "Apache License Version 2.0, January 2004": "Apache-2.0",
    "GNU General Public License Version 1, February 1989": "GPL-1.0-only",
    "GNU General Public License Version 2, June 1991": "GPL-2.0-only",
    "GNU General Public License Version 3, 29 June 2007": "GPL-3.0-only",
    "GNU Lesser General Public License Version 2.1, February 1999": "LGPL-2.1-only",
    "GNU Lesser General Public License Version 3, 29 June 2007": "LGPL-3.0-only",
    "GNU Affero General Public License Version 3, 19 November 2007": "AGPL-3.0-only",
    "Mozilla Public License Version 2.0": "MPL-2.0",
    "CC0 1.0 Universal": "CC0-1.0",
}
#: The sentence that follows a title in the text itself; a title alone may just be mentioned.
FIRST_SENTENCES = {"Apache-2.0": "apache-definition", "MPL-2.0": "mpl-contributor", "CC0-1.0": "cc0-purpose"}
#: Sentences with a slot for a name, as patterns over their words.
SLOTS = {
    "bsd-endorsement": r"neither the names? of .{1,200}? nor the names of (?:its|their|the|other|any) contributors "
    r"may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-contributor": r"(?:1\.1 )?contributor means each individual or legal entity that creates contributes to the "
    r"creation of or owns covered software",
}
#: The grant of the GNU licences; the name and number of the licence follow.
GNU_GRANT = ("you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
             "Foundation, either version {version} of the License, or (at your option) any later version")

#: Licence names without fillers, and what identifies them.
NAMES = {
    "mit": "MIT", "expat": "MIT", "isc": "ISC", "unlicense": "Unlicense", "zlib": "Zlib",
    "bsd 2 clause": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause", "2 clause bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "3 clause bsd": "BSD-3-Clause",
    "modified bsd": "BSD-3-Clause", "bsd": "BSD",
    "apache": "Apache", "apache 1.1": "Apache-1.1", "apache 2": "Apache-2.0", "apache software": "Apache",
    "apache software 2": "Apache-2.0",
    "mozilla public 1.1": "MPL-1.1", "mpl 1.1": "MPL-1.1", "mozilla public 2": "MPL-2.0", "mpl 2": "MPL-2.0",
    "eclipse public 1": "EPL-1.0", "epl 1": "EPL-1.0", "eclipse public 2": "EPL-2.0", "epl 2": "EPL-2.0",
    "cc0": "CC0-1.0", "cc0 1": "CC0-1.0", "cc0 1 universal": "CC0-1.0", "creative commons zero": "CC0-1.0",
}
GNU = {"GPL": ("gnu general public", "general public", "gnu gpl", "gpl"),
       "LGPL": ("gnu lesser general public", "lesser general public", "gnu lgpl", "lgpl"),
       "AGPL": ("gnu affero general public", "affero general public", "gnu agpl", "agpl")}
GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2", "2.1", "3"), "AGPL": ("3",)}
CC_TERMS = {"by": "attribution", "nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
CC_KINDS = ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
CC_VERSIONS = ("1", "2", "2.5", "3", "4")

#: Licences as sentences in their order, the most specific first.
RULES = [
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty", "mit-liability")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "isc-warranty")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("notice Apache-2.0", "apache-comply", "apache-warranty", "apache-see")),
    ("Apache-2.0", ("notice Apache-2.0", "apache-comply")),
    ("Unlicense", ("unlicense-grant", "unlicense-use")),
    ("Unlicense", ("unlicense-grant",)),
    *((name, (f"title {name}", FIRST_SENTENCES.get(name, "gnu-verbatim"))) for name in TITLES.values()),
]


def _dotted(version: str) -> str:
    return version if "." in version else f"{version}.0"


def _names() -> dict[str, str]:
    names = dict(NAMES)
    for kind, spellings in GNU.items():
        for name in spellings:
            names[name] = kind
            for version in GNU_VERSIONS[kind]:
                names[f"{name} {version}"] = f"{kind}-{_dotted(version)}-only"
                for later in ("or later", "or any later", "or at your option any later"):
                    names[f"{name} {version} {later}"] = f"{kind}-{_dotted(version)}-or-later"
    for kind, version in product(CC_KINDS, CC_VERSIONS):
        found = f"CC-{kind.upper().replace(' ', '-')}-{_dotted(version)}"
        long_name = " ".join(CC_TERMS[t] for t in kind.split())
        for name in (f"cc {kind}", f"creative commons {kind}", f"creative commons {long_name}"):
            names[f"{name} {version}"] = found
            names.setdefault(name, f"CC-{kind.upper().replace(' ', '-')}")
    return names


def _name_key(words: list[str]) -> str:
    """A licence name without fillers and without final zeros in its version."""
    kept = []
    for word in words:
        word = word.removeprefix("v") if re.fullmatch(r"v[0-9.]+", word) else word
        if word not in FILLERS:
            kept.append(re.sub(r"(?<=[0-9])\.0$", "", word))
    return " ".join(kept).replace("non commercial", "noncommercial").replace("share alike", "sharealike")


def words(sentence: str) -> list[str]:
    return WORDS.findall(sentence.lower())


LICENSE_NAMES = _names()
KNOWN = {" ".join(words(text)): name for name, text in SENTENCES.items()}
KNOWN |= {" ".join(words(GNU_GRANT.format(name=f"gnu {middle}general public license", version=version))):
          f"notice {kind}-{_dotted(version)}-or-later"
          for kind, middle in (("GPL", ""), ("LGPL", "lesser "), ("AGPL", "affero ")) for version in GNU_VERSIONS[kind]}
KNOWN |= {" ".join(words(title)): f"title {name}" for title, name in TITLES.items()}
WITH_SLOTS = re.compile("|".join(f"(?P<{name.replace('-', '_')}>{pattern})" for name, pattern in SLOTS.items()))
LONGEST = max(len(k.split()) for k in KNOWN)
#: Found in the words of everything that sentence_id recognises.
POSSIBLE = re.compile("|".join(["spdx license identifier ", GRANT, "neither the names? of ", "contributor means each ",
                                *sorted({" ".join(k.split()[:4]) for k in KNOWN})]))


def sentence_id(normalised: str) -> str | None:
    """The identifier of a sentence given as lower-case words, or None."""
    normalised = FREE_SOFTWARE.sub("", normalised)
    if normalised in KNOWN:
        return KNOWN[normalised]
    if slotted := WITH_SLOTS.fullmatch(normalised):
        return slotted.lastgroup.replace("_", "-")
    found = SPDX.match(normalised) or NOTICE.match(normalised)
    name = found and LICENSE_NAMES.get(_name_key(found[found.re.groups].split()))
    if not name or found.re is NOTICE and DENIAL.search(found[1] or ""):
        return None
    return f"notice {name}"
