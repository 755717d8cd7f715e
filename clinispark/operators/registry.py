"""EHR id assignment and the joins between admissions, registry and store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.functions import normalize_id
from clinispark.operators.compose import first_per_key
from clinispark.sources.store import template_documents

EHR_NAMESPACE = "clinispark:ehr"
COMPOSITION_NAMESPACE = "clinispark:composition"


def uuid_text(*parts) -> Column:
    """A UUID-shaped lower-case id (8-4-4-4-12 hex) hashed from ``parts``.

    Deterministic: the same parts give the same id on every run, so a rerun
    of a load never mints a second id.  A hashed id is not anonymisation.
    """
    h = F.md5(F.concat_ws("|", *[F.col(p) if isinstance(p, str) else p for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def new_registry_rows(patients: DataFrame, registry: DataFrame,
                      namespace: str = EHR_NAMESPACE) -> DataFrame:
    """Registry rows for distinct non-null patients that have none yet."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    new = ids.join(registry.select("patient_id"), "patient_id", "left_anti")
    return new.select("patient_id",
                      uuid_text(F.lit(namespace), F.col("patient_id").cast("string")).alias("ehr_id"),
                      F.localtimestamp().alias("created_at"))


def assign_ehr_ids(patients: DataFrame, registry: DataFrame,
                   namespace: str = EHR_NAMESPACE) -> DataFrame:
    """The registry after get-or-create: existing rows unchanged plus one new row per new patient."""
    existing = registry.select("patient_id", "ehr_id", F.col("created_at").cast("timestamp_ntz"))
    return existing.unionByName(new_registry_rows(patients, registry, namespace))


def attach_ehr_id(admissions: DataFrame, patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Admissions of listed, registered patients with the patient's EHR id."""
    listed = admissions.join(patients.select("patient_id"), "patient_id", "left_semi")
    return listed.join(registry.select("patient_id", "ehr_id"), "patient_id", "inner")


def skip_loaded(admissions: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Distinct (admission_id, patient_id) of admissions whose id is not stored yet."""
    return (admissions.select("admission_id", "patient_id").distinct()
            .join(loaded_ids.select("admission_id"), "admission_id", "left_anti"))


def resolve_patient(docs: DataFrame, registry: DataFrame, patients: DataFrame) -> DataFrame:
    """Each document with the registry patient of its EHR id, if that patient is still listed.

    Output: composition_id, ehr_id, patient_id (null if unknown), admission_number.
    """
    listed = registry.join(patients.select("patient_id"), "patient_id", "left_semi")
    by_ehr = listed.groupBy("ehr_id").agg(F.min("patient_id").alias("patient_id"))
    return (docs.select("composition_id", "ehr_id",
                        normalize_id("admission_id").alias("admission_number"))
            .join(by_ehr, "ehr_id", "left")
            .select("composition_id", "ehr_id", "patient_id", "admission_number"))


def recovered_pairs(store: DataFrame, admissions: DataFrame) -> DataFrame:
    """Pairs of patient and EHR id that the stored encounter documents prove, for a lost registry.

    A document belongs to every patient whose clean admissions have its
    admission number.  Output: patient_id, ehr_id, n_documents,
    first_committed_at and status: 'restored', or 'conflict' if the patient has
    another EHR id too or the EHR id another patient.
    """
    stays = admissions.select("admission_id", "patient_id").dropna().distinct()
    docs = template_documents(store).select("composition_id", "ehr_id", "committed_at",
                                            normalize_id("admission_id").alias("admission_id"))
    pairs = (docs.join(stays, "admission_id").groupBy("patient_id", "ehr_id", "composition_id")
             .agg(F.min("committed_at").alias("committed_at")).groupBy("patient_id", "ehr_id")
             .agg(F.count(F.lit(1)).alias("n_documents"), F.min("committed_at").alias("first_committed_at")))

    def ambiguous(key):
        return pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key, F.lit(True).alias(f"_{key}"))

    conflict = F.coalesce("_patient_id", "_ehr_id", F.lit(False))
    return (pairs.join(ambiguous("patient_id"), "patient_id", "left").join(ambiguous("ehr_id"), "ehr_id", "left")
            .select("patient_id", "ehr_id", "n_documents", "first_committed_at",
                    F.when(conflict, "conflict").otherwise("restored").alias("status")))


def second_ehrs(store: DataFrame, admissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patients with their EHR ids, and what becomes of each of their documents if every patient keeps one.

    A document belongs to the patient of the first clean row of its admission
    number; others are left alone.  First result, per patient: patient_id,
    status ('conflict' if one of the EHR ids holds another patient's document
    too, 'merged' if there are several, else 'single'), ehr_id (of the document
    committed first), n_ehrs, n_documents.  Second result, per document of the
    patients without a conflict: composition_id, patient_id, ehr_id (the one to
    keep), is_removed (a later document of the same admission exists), is_moved.
    """
    owner = first_per_key(admissions, "admission_id").select("admission_id", "patient_id")
    docs = (template_documents(store).select("composition_id", F.col("ehr_id").alias("old_ehr_id"), "committed_at",
                                             normalize_id("admission_id").alias("admission_id"))
            .join(owner, "admission_id"))
    place = F.struct("committed_at", "composition_id")
    pairs = docs.groupBy("patient_id", "old_ehr_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("committed_at", "composition_id", "old_ehr_id")).alias("first"))
    shared = pairs.groupBy("old_ehr_id").agg((F.count(F.lit(1)) > 1).alias("is_shared"))
    patients = (pairs.join(shared, "old_ehr_id").groupBy("patient_id")
                .agg(F.bool_or("is_shared").alias("conflict"), F.min("first")["old_ehr_id"].alias("ehr_id"),
                     F.count(F.lit(1)).alias("n_ehrs"), F.sum("n").alias("n_documents"))
                .select("patient_id", F.when(F.col("conflict"), "conflict").when(F.col("n_ehrs") > 1, "merged")
                        .otherwise("single").alias("status"), "ehr_id", "n_ehrs", "n_documents"))
    latest = docs.groupBy("admission_id").agg(F.max(place)["composition_id"].alias("latest_id"))
    removed = F.col("composition_id") != F.col("latest_id")
    plan = (docs.join(latest, "admission_id")
            .join(patients.where("status != 'conflict'").select("patient_id", "ehr_id"), "patient_id")
            .select("composition_id", "patient_id", "ehr_id", removed.alias("is_removed"),
                    (~removed & (F.col("old_ehr_id") != F.col("ehr_id"))).alias("is_moved")))
    return patients, plan
