"""Import of the hospital's CSV extracts into raw tables for cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from clinispark.functions import normalize_id
from clinispark.operators import cleaning as C
from clinispark.schemas import ORD, RAW_SCHEMAS
from clinispark.sources.tables import read_csv

#: Cell texts that mean "no value", as common data tools write and read them.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
#: Raw table and needed columns of each extract.
EXTRACTS = {
    "patients": ("hosp_patients", C.RAW_PATIENT_COLUMNS),
    "admissions": ("hosp_admissions", C.RAW_ADMISSION_COLUMNS),
    "labs": ("hosp_labevents", C.RAW_LAB_COLUMNS),
    "prescriptions": ("hosp_prescriptions", C.RAW_PRESCRIPTION_COLUMNS),
}
REPORT = "table_name string, column_name string, n_rows long, n_missing long"


def _typed(name: str, dtype: DataType) -> Column:
    """A text cell as its declared type; what is no such value gives null."""
    if isinstance(dtype, StringType):
        return F.col(name)
    if dtype.typeName() in ("long", "integer"):
        return normalize_id(name).try_cast(dtype).alias(name)
    return F.col(name).try_cast(dtype).alias(name)


def import_extracts(spark: SparkSession, paths: dict[str, str], out_dir: str,
                    missing: tuple[str, ...] = MISSING) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the four raw tables from CSV extracts; return them and the missing values per column.

    ``paths`` gives a file or folder for each of ``patients``, ``admissions``,
    ``labs`` and ``prescriptions``.  Each extract is read once: rows and missing
    cells are counted while its table is written.  The tables hold the columns
    that cleaning needs, with their declared types, and the source order.
    """
    raw, counts = {}, []
    for name, (table, columns) in EXTRACTS.items():
        cells = read_csv(spark, paths[name], columns, missing)
        seen = Observation(f"{name} extract")
        cells = cells.observe(seen, F.count(F.lit(1)).alias("n_rows"),
                              *(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        path = f"{out_dir.rstrip('/')}/{name}"
        types = {f.name: f.dataType for f in RAW_SCHEMAS[table]}
        cells.select(*(_typed(c, types[c]) for c in columns), ORD).write.mode("overwrite").parquet(path)
        raw[name] = spark.read.parquet(path)
        counts += [(name, c, seen.get["n_rows"], seen.get[c]) for c in columns]
    return raw, spark.createDataFrame(counts, REPORT)
