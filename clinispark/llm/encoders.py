"""Public tokenizer vocabularies in Python workers: texts cut where no token crosses, parts encoded in batches."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Between a word and a single space or line feed with a word behind it: no token crosses such a place.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Characters that are encoded at once, about; longer texts are sliced at a cut.
SLICE = 1 << 20
#: Distinct parts whose result a task remembers, at most.
MEMO = 1 << 19


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """A text in slices of about ``size`` characters that end at a cut; without one the slice is longer."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(texts: Iterable[str], size: int = SLICE) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``size`` characters: the texts' slices, each with the place of its text."""
    places, batch, held = [], [], 0
    for i, text in enumerate(texts):
        for piece in slices(text, size):
            places.append(i)
            batch.append(piece)
            held += len(piece)
            if held >= size:
                yield places, batch
                places, batch, held = [], [], 0
    if batch:
        yield places, batch


class Places(dict):
    """Numbers distinct parts in the order of their first use; ``new`` lists those not yet taken from it."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = place = len(self)
        self.new.append(part)
        return place

    def of(self, text: str) -> np.ndarray:
        """The places of the parts of a text that starts and ends at a cut."""
        parts = CUT.split(text) if text else []
        return np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names on this worker."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer file: ``.json`` of the tokenizers library or ``.model`` of sentencepiece.

    ``encode`` takes parts of texts cut at :data:`CUT` and returns the tokens
    that each has inside its text.  Sentencepiece puts a space before a text,
    so its texts are given with that space.
    """

    def __init__(self, name: str, folder: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        path = vocabulary_path(name, folder)
        self.spaced = name.endswith(".model")
        if self.spaced:
            from sentencepiece import SentencePieceProcessor

            self.model = SentencePieceProcessor(model_file=path)
            if any("▁" in p.lstrip("▁") or "\n" in p for p in self.pieces()):
                raise ValueError(f"{name} has tokens that cross words, so its texts can't be cut")
        else:
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_file(path)

    def pieces(self) -> list[str]:
        """Tokens of a ``.model`` as written in its file, by id."""
        return [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]

    def tokens(self) -> list[bytes]:
        """Their bytes: U+2581 stands for a space, ``<0xHH>`` for a byte."""
        coded = re.compile(r"<0x([0-9A-F]{2})>\Z")
        return [bytes.fromhex(m[1]) if (m := coded.match(p)) else p.replace("▁", " ").encode()
                for p in self.pieces()]

    def encode(self, parts: list[str]) -> list[list[int]]:
        if not self.spaced:
            return [e.ids for e in self.model.encode_batch(parts, add_special_tokens=False)]
        # The space that the library adds stands for the part's own, or comes off again before a line feed.
        found = self.model.encode([p[1:] if p[:1] == " " else p for p in parts], num_threads=1)
        return [ids if p[:1] == " " else ids[1:] for p, ids in zip(parts, found, strict=True)]

    def lengths(self, parts: list[str]) -> list[int]:
        """Number of tokens of each part."""
        if self.spaced:
            return list(map(len, self.encode(parts)))
        return list(map(len, self.model.encode_batch(parts, add_special_tokens=False)))


class ByteLevelVocabulary:
    """A byte-level ``.json`` vocabulary, encoded by its tokens' bytes and ranks.

    In such a vocabulary a token's id is the rank of the merge that makes it,
    so this gives the tokens of the file's own library, faster for short parts.
    Names of special tokens are plain text.
    """

    #: How the tokenizer splits a text before it merges bytes.
    PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, name: str, folder: str | None = None):
        from tiktoken import Encoding

        with open(vocabulary_path(name, folder), encoding="utf-8") as file:
            content = json.load(file)
        # Every byte is written as one printable character: itself, or the next one from U+0100.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}
        special = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if i not in special}
        by_id = {i: t for t, i in ranks.items()} | special
        self._tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.model = Encoding(name, pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def tokens(self) -> list[bytes]:
        return self._tokens

    def encode(self, parts: list[str]) -> list[list[int]]:
        return list(map(self.model.encode_ordinary, parts))
