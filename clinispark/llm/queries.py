"""The operators applied to whole tables: one ``(spark, tables_dir)`` function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinispark.llm import (
    collocations,
    decontamination,
    html_extraction,
    license_scan,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
    token_alignment,
    token_counts,
)

#: Labelled documents that a quality model is trained on, at most.
TRAINING_ROWS = 8000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether rules and boosted trees keep it."""
    documents = table(spark, tables_dir, "documents")
    trees = quality_rules.fit(quality_classifier.labelled_examples(
        documents, table(spark, tables_dir, "labels"), "quality", TRAINING_ROWS))
    return quality_rules.with_quality_rules(documents, trees, keep=["doc_id"])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licences it states or contains, and where."""
    return license_scan.with_licenses(table(spark, tables_dir, "documents"), keep=["doc_id"])


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its article, without what the pages of its site share and without page furniture."""
    return html_extraction.extract_main_text(table(spark, tables_dir, "pages"), keep=["page_id", "url"])


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, digest of the rest."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources to target weights takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words shared verbatim with benchmark items, which items, and the verdict."""
    found = decontamination.benchmark_overlap(table(spark, tables_dir, "documents"),
                                              table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def quality_weights(spark: SparkSession, tables_dir: str):
    """Weights of the quality classifier, trained on labelled documents that are not held out."""
    examples = quality_classifier.labelled_examples(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), "quality", TRAINING_ROWS)
    return quality_classifier.fit(examples)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: quality score, verdict, and whether it was held out from training."""
    scored = quality_classifier.with_quality(table(spark, tables_dir, "documents"),
                                             quality_weights(spark, tables_dir), keep=["doc_id"])
    return scored.select("doc_id", quality_classifier.held_out().alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes and tokens of its whole text, and whether it exceeds a context of 2048 tokens."""
    return token_counts.with_token_counts(table(spark, tables_dir, "documents"), "word_bpe_49k.json", keep=["doc_id"])


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers align, and how common its linked pairs are."""
    return token_alignment.align_tokens(table(spark, tables_dir, "documents"), "byte_bpe_50k.json",
                                        "piece_bpe_32k.model", keep=["doc_id"])


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the 2000 phrases whose words go together most, with their counts."""
    return collocations.mine_phrases(table(spark, tables_dir, "documents"))
