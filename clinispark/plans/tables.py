"""Clean tables of one folder of raw extracts, with the removal cascade.

A patient removed by cleaning removes its admissions; a removed admission
removes its labs and orders.  The tables keep ``_ord`` for "first" rules;
use :func:`clinispark.operators.cleaning.public` for the published columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clinispark.operators import cleaning as C
from clinispark.sources.tables import read_raw


@dataclass
class CleanTables:
    patients: DataFrame
    admissions: DataFrame
    labs: DataFrame
    prescriptions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"patients": self.patients, "admissions": self.admissions, "labs": self.labs,
                "prescriptions": self.prescriptions}


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four raw extracts with source order."""
    names = {"patients": "hosp_patients", "admissions": "hosp_admissions",
             "labs": "hosp_labevents", "prescriptions": "hosp_prescriptions"}
    return {k: read_raw(spark, tables_dir, v, ordered=True) for k, v in names.items()}


def clean_from_raw(raw: dict[str, DataFrame]) -> CleanTables:
    """Run the four cleaners with the patient → admission → child cascade."""
    patients = C.clean_patients(raw["patients"])
    admissions = C.clean_admissions(raw["admissions"], patients)
    labs = C.clean_labs(raw["labs"], admissions)
    prescriptions = C.clean_prescriptions(raw["prescriptions"], admissions)
    return CleanTables(patients, admissions, labs, prescriptions)


def clean_tables(spark: SparkSession, tables_dir: str) -> CleanTables:
    """Clean tables computed from the raw extracts in ``tables_dir``."""
    return clean_from_raw(raw_tables(spark, tables_dir))
