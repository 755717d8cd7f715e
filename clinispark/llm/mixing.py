"""Mixing of sources to target weights by distributed prefix sums over randomly ordered documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinispark.llm.frames import ROW, WHITE_SPACE, column, numbered, others, stored

#: Documents in one range of a source's random order, about: what one task sorts at a time.
RANGE_ROWS = 5000
SEED = 7


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+", -1)))
            .otherwise(0).cast("long"))


def source_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share ``share`` times all sizes.  A target stops at ``most_epochs`` times
    its source's size and the excess goes to the others by weight.  That fills
    all sources to one common level of words per weight, found by running sums
    over the sources sorted by the level at which each is full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    ranked = (sources
              .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                 (F.row_number().over(by_name) - 1) % len(weights) + 1))
              .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    # The level rises while it fills the source at hand and falls afterwards: its peak is the common one.
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_epochs: float = 2.0) -> DataFrame:
    """Return ``key, size, source_size, target, taken`` for every document.

    Each source's documents are put in a random order fixed by a hash of their
    key.  Whole epochs over the source are taken as long as they fit its
    target; the last, partial epoch follows the order and ends exactly at the
    target, inside a document if need be, which then gives its first words
    only.  ``taken`` counts a document's words over all epochs.

    The order is cut into equal ranges of the hash, so a source of any size
    spreads over many tasks: running sums inside the ranges are shifted by
    those of the ranges before them.  Null texts have no words; a null source
    is a source of its own; repeated keys are ordered by size; an empty table
    gives an empty result.
    """
    return _plan(documents, key, key, text, source, weights, share, most_epochs).withColumnRenamed("id", key)


def _plan(documents: DataFrame, id_: str, key: str, text: str, source: str,
          weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """:func:`mix_sources` with the column ``id_``, as ``id``, in place of the key."""
    # Rows without a key are spread by their text.
    order = F.xxhash64(F.lit(SEED), column(key), F.when(column(key).isNull(), column(text)))
    sized = stored(documents.select(
        column(id_).alias("id"), order.alias("order"), column(source).cast("string").alias("source"),
        word_count(column(text)).alias("size")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("n"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most_epochs)
    plan = (totals.select(F.col("source").alias("s"), (F.col("n") / RANGE_ROWS + 1).cast("int").alias("ranges"))
            .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source"))
    place = F.shiftrightunsigned("order", 1)
    # 31 leading bits of the place, spread over the source's ranges in order.
    placed = (sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("place", place)
              .withColumn("range", F.shiftright(F.shiftright("place", 32) * F.col("ranges"), 31)))
    before = (placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("range"))
                          - F.col("words"))
              .select(F.col("source").alias("s"), F.col("range").alias("r"), "before"))
    in_range = Window.partitionBy("source", "range").orderBy("place", "size", "id")
    start = (F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
             + F.col("before"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last - F.col("start")))
    return (placed.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("start", start)
            .select("id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    source: str = "source", **settings) -> DataFrame:
    """The mix itself: one row per taken copy of a document, with ``epoch`` (from 1).

    The columns are those of ``documents``.  A document that the budget cuts
    appears in that epoch with its first words only.  Rows are planned and
    taken one by one, so those with a null or repeated key count like any other.
    """
    rows = numbered(documents, "documents")
    mix = (_plan(rows, ROW, key, text, source, **settings).where("taken > 0")
           .select(F.col("id").alias(ROW), F.col("size").alias("__size"), F.col("taken").alias("__taken")))
    copies = F.ceil(F.col("__taken") / F.col("__size")).cast("int")
    left = F.col("__taken") - (F.col("epoch") - 1) * F.col("__size")
    words = F.split(column(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    lead = F.when(F.substring(column(text), 1, 1).rlike(r"[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(words, 1, (left + lead).cast("int")), "")
    whole = F.when(left < F.col("__size"), cut).otherwise(column(text)).alias(text)
    return (rows.select(*map(column, others(rows, ["epoch"]))).join(mix, ROW)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), copies)))
            .select(*(whole if c == text else column(c) for c in others(documents, ["epoch"])), "epoch"))
