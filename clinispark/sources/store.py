"""The document store and the EHR registry as tables.

A store is an immutable snapshot (any Parquet path, e.g. an export of an
earlier system) plus an append-only folder this library writes to,
partitioned by ``template_id`` so that reads for one template prune the
other partitions.  Reading a store is the union of both.  The registry
(patient → EHR id, write-once) has the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinispark.functions import normalize_id, strict_integer
from clinispark.schemas import (
    DOCUMENT_SUMMARY,
    ENCOUNTER_TEMPLATE,
    LAB_ARCHETYPE,
    MEDICATION_ARCHETYPE,
    RAW_SCHEMAS,
)
from clinispark.session import setting

STORE_COLUMNS = ["composition_id", "ehr_id", "template_id", "admission_id", "committed_at",
                 "composition"]
REGISTRY_COLUMNS = ["patient_id", "ehr_id", "created_at"]
#: Documents repeat the same field names thousands of times, which this codec packs far better than the default.
TEXT_COMPRESSION = "zstd"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Does ``path`` exist on its file system (local, HDFS, object store)?"""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass(frozen=True)
class DocumentStore:
    """Stored documents: ``snapshot`` (read-only Parquet) plus ``appended`` (written here)."""

    snapshot: str | None = None
    appended: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows with the store columns; ``committed_at`` as ``timestamp_ntz``."""
        schema = RAW_SCHEMAS["ehr_compositions"]
        parts = []
        if self.snapshot:
            parts.append(spark.read.schema(schema).parquet(self.snapshot).select(*STORE_COLUMNS))
        if self.appended and path_exists(spark, self.appended):
            parts.append(spark.read.schema(schema).parquet(self.appended).select(*STORE_COLUMNS))
        if not parts:
            parts.append(spark.createDataFrame([], schema).select(*STORE_COLUMNS))
        return _union(parts)

    def append(self, rows: DataFrame) -> None:
        """Append document rows (store columns) to the writable folder.

        The files of several templates are written side by side.  By default
        Spark sorts the rows by template first, so all texts of a task would
        have to fit in its memory or spill.
        """
        if not self.appended:
            raise ValueError("this store has no writable folder")
        with setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8"):
            (rows.select(*STORE_COLUMNS).withColumn("committed_at", F.col("committed_at").cast("timestamp_ntz"))
             .write.mode("append").option("compression", TEXT_COMPRESSION).partitionBy("template_id")
             .parquet(self.appended))


@dataclass(frozen=True)
class Registry:
    """Write-once patient → EHR id map: ``snapshot`` plus ``appended`` rows."""

    snapshot: str | None = None
    appended: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        schema = RAW_SCHEMAS["ehr_registry"]
        parts = []
        if self.snapshot:
            parts.append(spark.read.schema(schema).parquet(self.snapshot))
        if self.appended and path_exists(spark, self.appended):
            parts.append(spark.read.schema(schema).parquet(self.appended))
        if not parts:
            parts.append(spark.createDataFrame([], schema))
        return _union([p.select(*REGISTRY_COLUMNS) for p in parts])

    def append(self, rows: DataFrame) -> None:
        if not self.appended:
            raise ValueError("this registry has no writable folder")
        (rows.select(*REGISTRY_COLUMNS).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
         .write.mode("append").parquet(self.appended))


# --------------------------------------------------------------------------- store queries
def template_documents(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """Stored rows of one template (a pushed-down filter, a pruned partition when appended)."""
    return store.where(F.col("template_id") == template_id)


def loaded_admission_ids(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """Distinct stored episode ids that are integers ('123.0', 'EP-1' and null are skipped)."""
    ids = strict_integer("admission_id").alias("admission_id")
    return (template_documents(store, template_id).select(ids)
            .where(F.col("admission_id").isNotNull()).distinct())


def array_count(arr) :
    """Number of elements, 0 for a missing array (independent of size-of-null settings)."""
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def _first_entry(content, archetype: str):
    return F.get(F.filter(content, lambda e: e["archetype_node_id"] == archetype), 0)


def scan_compositions(store: DataFrame, template_id: str = ENCOUNTER_TEMPLATE) -> DataFrame:
    """One flat record per stored document: ids, context times and child counts.

    Only the fields needed are parsed from the JSON text.
    """
    doc = F.from_json("composition", DOCUMENT_SUMMARY)
    content = F.col("_doc.content")
    labs = _first_entry(content, LAB_ARCHETYPE)["data"]["events"]
    meds = _first_entry(content, MEDICATION_ARCHETYPE)["activities"]
    return (template_documents(store, template_id)
            .select("composition_id", "ehr_id", "admission_id", doc.alias("_doc"))
            .select("composition_id", "ehr_id", "admission_id",
                    F.col("_doc.context.start_time.value").alias("start_time"),
                    F.col("_doc.context.end_time.value").alias("end_time"),
                    array_count(labs).cast("int").alias("n_lab_events"),
                    array_count(meds).cast("int").alias("n_med_activities")))


def lookup_compositions(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored documents that ``requests`` (``ehr_id, requested_id``) ask for.

    With a ``requested_id`` that is the document with both ids, else every
    document of the EHR.  A request that finds nothing gives one row with nulls;
    ids compare exactly.
    """
    asked = requests.where(F.col("ehr_id").isNotNull()).select("ehr_id", "requested_id").distinct()
    docs = store.select("ehr_id", "composition_id", "template_id", "composition")
    by_both = (asked.where(F.col("requested_id").isNotNull())
               .join(docs.withColumn("requested_id", F.col("composition_id")), ["ehr_id", "requested_id"], "left"))
    by_ehr = asked.where(F.col("requested_id").isNull()).join(docs, "ehr_id", "left")
    return by_both.unionByName(by_ehr).select("ehr_id", "requested_id", "composition_id", "template_id", "composition")
