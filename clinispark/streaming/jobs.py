"""Structured Streaming jobs over arriving extracts.

Each job reads a table as a file stream, keeps its progress in a
checkpoint folder and writes its output durably (Parquet sink or the
document store), so a restart resumes where it stopped.  The functions
run the stream until the available input is processed (``availableNow``)
and return the final result read back from the durable output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinispark.functions import normalize_id
from clinispark.operators import cleaning as C
from clinispark.operators.cleaning import RAW_ADMISSION_COLUMNS, keep_with_parent
from clinispark.operators.compose import first_per_key
from clinispark.plans import jobs
from clinispark.plans.tables import CleanTables
from clinispark.schemas import ORD, RAW_SCHEMAS
from clinispark.session import fresh_dir
from clinispark.sources.store import (
    DocumentStore,
    Registry,
    loaded_admission_ids,
    path_exists,
    scan_compositions,
    template_documents,
)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table given as a folder or as a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _filed(spark: SparkSession, events: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Rows of a stream, written as they arrive and read back when the available input is done.

    The stream keeps no state: copies are told apart when the rows are read, so
    results of any age count, whatever the order of their files.
    """
    out_path = f"{work_dir}/{name}"
    _run(events.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", f"{work_dir}/{name}-checkpoint")
         .trigger(availableNow=True).start())
    return spark.read.schema(events.schema).parquet(out_path)


# --------------------------------------------------------------------------- daily arrivals
def daily_lab_arrivals(spark: SparkSession, labs_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lab results and admissions touched per filing day, re-delivered copies counted once.

    Counts are built up per (day, result) and (day, admission), so a busy day
    spreads over all tasks.
    """
    events = stream_table(spark, labs_path, RAW_SCHEMAS["hosp_labevents"], max_files_per_trigger)
    filed = _filed(spark, events.select("labevent_id", F.to_date("storetime").alias("day"),
                                        normalize_id("hadm_id").alias("admission_id")), work_dir, "daily")
    results = filed.groupBy("day", "labevent_id").agg(F.min("admission_id").alias("admission_id"))
    per_admission = results.groupBy("day", "admission_id").agg(F.count(F.lit(1)).alias("n_results"))
    return (per_admission.groupBy("day")
            .agg(F.sum("n_results").cast("long").alias("n_results"),
                 F.count("admission_id").alias("n_admissions")))


# --------------------------------------------------------------------------- late results
def first_commit_per_admission(store: DataFrame) -> DataFrame:
    """Per admission number, the earliest commit time of its encounter documents."""
    return (template_documents(store)
            .select(normalize_id("admission_id").alias("admission_id"), "committed_at")
            .where(F.col("admission_id").isNotNull())
            .groupBy("admission_id").agg(F.min("committed_at").alias("committed_at")))


def late_lab_results(spark: SparkSession, labs_path: str, store: DataFrame, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lab results filed after their admission's first document was stored.

    A stream-static join against the first commit per admission; only late
    results are written.
    """
    events = stream_table(spark, labs_path, RAW_SCHEMAS["hosp_labevents"], max_files_per_trigger)
    late = (events.select("labevent_id", normalize_id("hadm_id").alias("admission_id"), "storetime")
            .join(first_commit_per_admission(store), "admission_id", "inner")
            .where(F.col("storetime") > F.col("committed_at"))
            .select("labevent_id", "admission_id", "storetime", "committed_at"))
    return (_filed(spark, late, work_dir, "late").groupBy("labevent_id")
            .agg(F.min_by(F.struct("admission_id", "storetime", "committed_at"),
                          F.col("storetime")).alias("v"))
            .select("labevent_id", "v.admission_id", "v.storetime", "v.committed_at"))


# --------------------------------------------------------------------------- continuous load
def load_completed_admissions(spark: SparkSession, admissions_path: str,
                              others: Callable[[], dict[str, DataFrame]], registry: Registry, store: DocumentStore,
                              work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load a document for each admission once its first clean row has a discharge time.

    Raw admission rows are cleaned in the micro-batch they arrive in.  Rows
    whose admission isn't stored wait in a table below ``work_dir``: no discharge
    yet, or a patient who isn't known yet.  Every micro-batch looks at them again
    together with the new rows.  ``others`` reads the other raw tables
    (``patients``, ``labs``, ``prescriptions``) as they are by then.  A replayed
    micro-batch starts from the same waiting rows and skips stored admissions,
    so a restart skips nothing and stores nothing twice.  Returns receipts for
    every document in the store's append folder.
    """
    def waiting(batch_id: int) -> str:
        return f"{work_dir}/waiting/{batch_id}"

    def load(batch: DataFrame, batch_id: int) -> None:
        place = F.struct(F.lit(batch_id).cast("long").alias("batch"), "_file", "_row")
        rows = batch.where("hadm_id is not null").withColumn(ORD, place).drop("_file", "_row")
        if batch_id and path_exists(spark, waiting(batch_id - 1)):
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(waiting(batch_id - 1)))
        arrived_dir = fresh_dir(spark, "arrived")
        rows.write.parquet(arrived_dir)
        arrived = spark.read.schema(rows.schema).parquet(arrived_dir)

        raw = others()
        patients = C.clean_patients(raw["patients"])
        stays = first_per_key(C.clean_admissions(arrived, patients), "admission_id").where("discharge_time is not null")
        done_dir = fresh_dir(spark, "completed")
        stays.join(loaded_admission_ids(store.read(spark)), "admission_id", "left_anti").write.parquet(done_dir)
        done = spark.read.parquet(done_dir)

        def of_done(table: str) -> DataFrame:
            return raw[table].join(done.select("admission_id"), normalize_id("hadm_id") == F.col("admission_id"), "left_semi")

        # Only this batch's patients are registered, and only the rows of its admissions cleaned.
        jobs.load_incremental(spark, CleanTables(
            keep_with_parent(patients, done, "patient_id"), done, C.clean_labs(of_done("labs"), done),
            C.clean_prescriptions(of_done("prescriptions"), done)), registry, store)
        stored = loaded_admission_ids(store.read(spark))
        (arrived.join(stored, F.col("hadm_id") == F.col("admission_id"), "left_anti")
         .write.mode("overwrite").parquet(waiting(batch_id)))

    stream = stream_table(spark, admissions_path, RAW_SCHEMAS["hosp_admissions"], max_files_per_trigger)
    placed = stream.select(*RAW_ADMISSION_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    _run(placed.writeStream.foreachBatch(load)
         .option("checkpointLocation", f"{work_dir}/load-checkpoint")
         .trigger(availableNow=True).start())
    return appended_receipts(spark, registry, store)


def appended_receipts(spark: SparkSession, registry: Registry, store: DocumentStore) -> DataFrame:
    """Receipts of every document in the store's append folder, derived from durable state."""
    docs = scan_compositions(DocumentStore(appended=store.appended).read(spark))
    return (docs.join(registry.read(spark).select("patient_id", "ehr_id"), "ehr_id", "left")
            .select(F.col("admission_id").cast("long").alias("admission_id"), "patient_id", "ehr_id", "composition_id",
                    F.col("n_lab_events").cast("long").alias("n_labs"),
                    F.col("n_med_activities").cast("long").alias("n_meds")))
