"""Token counts of whole texts for a public tokenizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinispark.llm.encoders import MEMO, Places, Vocabulary, balanced
from clinispark.llm.frames import column, others, with_computed


class TokenCounter:
    """Numbers of tokens of the texts of one Arrow array after another.

    Texts are encoded in batches of about equal size, long ones in slices; a
    part between two cuts that comes again is not encoded again.
    """

    def __init__(self, vocabulary: str, folder: str | None):
        self.source, self.vocabulary = (vocabulary, folder), None
        self.places, self.lengths = Places(), np.zeros(0, np.int64)

    def __call__(self, texts) -> tuple[list[int]]:
        self.vocabulary = self.vocabulary or Vocabulary(*self.source)
        before = " " if self.vocabulary.spaced else ""
        counts = [0] * len(texts)
        for indexes, batch in balanced(before + t if t else "" for t in texts.to_pylist()):
            if len(self.places) > MEMO:
                self.places, self.lengths = Places(), self.lengths[:0]
            parts = list(map(self.places.of, batch))
            if new := self.places.take_new():
                self.lengths = np.concatenate([self.lengths, self.vocabulary.lengths(new)])
            for i, found in zip(indexes, parts, strict=True):
                counts[i] += int(self.lengths[found].sum())
        return (counts,)


def with_token_counts(documents: DataFrame, vocabulary: str, text: str = "text", limit: int = 2048,
                      folder: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) for each text.

    Counts are those of the tokenizer's own library for the whole text,
    without begin, end or padding tokens; the names of special tokens inside a
    text count as the library has them by default.  ``vocabulary`` names the
    file in ``folder`` (default: TOKENIZER_DIR of the workers).  A null or
    empty text has no bytes and no tokens.  Only lengths leave the workers.
    Existing columns named like the new ones are replaced; ``keep`` names the
    others to return (default: all).
    """
    new = ["n_bytes", "n_tokens", "over_limit"]
    kept = [c for c in others(documents, new) if keep is None or c in keep]
    sized = documents.select(*map(column, dict.fromkeys([*kept, text])),
                             F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long").alias("__bytes"))
    counted = with_computed(sized, [text], TokenCounter(vocabulary, folder), "__tokens long", [*kept, "__bytes"])
    return counted.select(*map(column, kept), F.col("__bytes").alias("n_bytes"), F.col("__tokens").alias("n_tokens"),
                          (F.col("__tokens") > limit).alias("over_limit"))
