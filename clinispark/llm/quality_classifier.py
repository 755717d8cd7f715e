"""Quality classifier: logistic regression over hashed word n-grams, trained by FTRL-proximal updates."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinispark.llm.frames import column, utf8, with_computed

#: Words and runs of symbols; ASCII white space separates them.
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0D]+")
#: Stands for a word that repeats the word before it.
REPEATED = 0x9E3779B1
BLOCK = 1 << 20


@dataclass(frozen=True)
class Settings:
    """Number of weights, and the FTRL learning rate, smoothing and penalties."""

    buckets: int = 1 << 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 4


def _pieces(text: bytes):
    """The text in pieces of about ``BLOCK`` bytes, cut at spaces or line feeds."""
    start = 0
    while start < len(text):
        cuts = [c for c in (text.find(b" ", start + BLOCK), text.find(b"\n", start + BLOCK)) if c >= 0]
        end = min(cuts, default=len(text))
        yield text[start:end]
        start = end


def features(text: bytes | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's word 1-grams and 2-grams, and their counts scaled to length 1."""
    index, n, last = np.zeros(0, np.int64), np.zeros(0), 0
    for piece in _pieces(text or b""):
        hashes = np.array([last, *map(crc32, TOKENS.findall(piece))], np.uint64)
        last = int(hashes[-1])
        at, counts = np.unique(_grams(hashes, buckets), return_counts=True)
        if len(index):
            at, where = np.unique(np.concatenate([index, at]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([n, counts]))
        index, n = at, counts
    n = n / max(np.sqrt((n * n).sum()), 1.0)
    return np.append(index, 0), np.append(n, 1.0)  # bucket 0 carries the bias


def _grams(one: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of the 1-grams and 2-grams that end in each token but the first."""
    again = one[1:] == one[:-1]
    one_grams = np.where(again, np.uint64(REPEATED), one[1:])
    with np.errstate(over="ignore"):
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ one[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    grams = np.concatenate([one_grams * np.uint64(0x9E3779B97F4A7C15), two[~again]])
    return ((grams >> np.uint64(40)) % np.uint64(buckets - 1) + np.uint64(1)).astype(np.int64)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], settings: Settings = Settings()) -> np.ndarray:
    """Weights after passing over ``(buckets, values, label)`` rows with FTRL-proximal updates."""
    s = settings
    z, n = np.zeros(s.buckets), np.zeros(s.buckets)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2)

    order = np.random.default_rng(0)
    for _ in range(s.epochs):
        for k in order.permutation(len(rows)):
            i, x, label = rows[k]
            w = weights(i)
            g = (_probability(w @ x) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / s.alpha * w
            n[i] += g * g
    return weights(slice(None)).astype(np.float32)


def _probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit(examples: DataFrame, text: str = "text", label: str = "label",
        settings: Settings = Settings()) -> np.ndarray:
    """Train on ``examples``, which the caller keeps to a bounded number of rows.

    Rows are hashed on the executors; only bucket numbers and counts come to
    the driver.  Rows with a null label are left out.  Without rows every
    weight is 0 and every score 0.5.
    """
    def compute(texts):
        made = [features(t, settings.buckets) for t in utf8(texts)]
        return [i.astype("<i4").tobytes() for i, _ in made], [x.astype("<f4").tobytes() for _, x in made]

    rows = with_computed(examples.where(column(label).isNotNull())
                         .select(column(text).alias("t"), column(label).cast("int").alias("y")),
                         ["t"], compute, "i binary, x binary", ["y"])
    data = sorted((bytes(r.i), bytes(r.x), r.y) for r in rows.toLocalIterator())
    return train([(np.frombuffer(i, "<i4"), np.frombuffer(x, "<f4").astype(float), y) for i, x, y in data],
                 settings)


def with_quality(documents: DataFrame, weights: np.ndarray, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher for label 1) and ``predicted`` (1 from a score of 0.5).

    The score is the sparse dot product of a whole text's hashed n-grams with
    the weights.  A null or empty text has no n-grams; its score is that of the
    bias alone.
    """
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def compute(texts):
        w = sent.value
        scores = []
        for t in utf8(texts):
            i, x = features(t, len(w))
            scores.append(float(_probability(w[i] @ x)))
        return scores, [int(s >= 0.5) for s in scores]

    return with_computed(documents, [text], compute, "score double, predicted int", keep)


def labelled_examples(documents: DataFrame, labels: DataFrame, label: str, most_rows: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``most_rows`` documents with their ``label``, the same ones in every run.

    Rows whose key has a CRC-32 (as text) that leaves remainder 1 by 3 are
    never drawn: they are held out to measure a model on.
    """
    drawn = (labels.where(column(label).isNotNull() & ~held_out(key))
             .select(key, column(label).cast("int").alias("label"))
             .orderBy(F.xxhash64(key), key).limit(most_rows))
    return documents.select(key, text).join(F.broadcast(drawn), key).select(text, "label")


def held_out(key: str = "doc_id"):
    """Whether a row is kept from training."""
    return F.crc32(column(key).cast("string").cast("binary")) % 3 == 1
