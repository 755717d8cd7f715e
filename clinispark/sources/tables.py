"""Scans of raw extracts with declared schemas and a source-order column.

"First" rules of the pipeline (first row of a repeated admission, first
three labs of an admission, list order of nested children) follow the raw
file order.  Every scan therefore adds ``_ord``: a sortable key made of the
file's rank among the scanned files (sorted by path) and the row's position
inside its file.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinispark.schemas import ORD, RAW_SCHEMAS

_ROW_BITS = 40
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):/+"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _norm_col(c):
    return F.regexp_replace(c, _SCHEME, "$1:///")


def _norm_py(path: str) -> str:
    return re.sub(_SCHEME, lambda m: m.group(1) + ":///", path)


#: Files whose ranks are broadcast, at most; the ranks of more files are joined by a shuffle.
BROADCAST_FILES = 50_000


def _file_ranks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``_file, _rank`` of the scanned files in the order of their paths."""
    files = sorted(set(map(_norm_py, paths)))
    ranks = spark.createDataFrame(list(zip(files, range(len(files)))), "_file string, _rank long")
    return F.broadcast(ranks) if len(files) <= BROADCAST_FILES else ranks


def with_source_order(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Add ``_ord`` (long) to a Parquet scan: file rank, then row index in the file."""
    if len(df.inputFiles()) <= 1:
        return df.withColumn(ORD, F.col("_metadata.row_index"))
    # The hidden metadata column ends at the join, so the row index is taken before it.
    placed = df.select("*", F.col("_metadata.row_index").alias("_row"),
                       _norm_col(F.col("_metadata.file_path")).alias("_file"))
    return (placed.join(_file_ranks(spark, df.inputFiles()), "_file")
            .withColumn(ORD, F.shiftleft("_rank", _ROW_BITS) + F.col("_row")).drop("_file", "_rank", "_row"))


def read_parquet(spark: SparkSession, path: str, schema: StructType,
                 ordered: bool = False) -> DataFrame:
    """Read Parquet with a declared schema (no inference); optionally add ``_ord``."""
    df = spark.read.schema(schema).parquet(path)
    return with_source_order(spark, df) if ordered else df


def read_raw(spark: SparkSession, tables_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Read one raw table of ``tables_dir`` by name with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), RAW_SCHEMAS[name], ordered)


def placed(rows: DataFrame, *columns) -> DataFrame:
    """Rows of text files with their file and their place in it, for :func:`in_source_order`.

    A part of a file starts at a byte and has fewer rows than bytes, so start
    plus running number orders the rows of all parts.
    """
    number = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return rows.select(*columns, _norm_col(F.col("_metadata.file_path")).alias("_file"),
                       (F.col("_metadata.file_block_start") + number).alias("_pos"))


def in_source_order(spark: SparkSession, rows: DataFrame, paths: list[str]) -> DataFrame:
    """:func:`placed` rows with ``_ord``: the order of the files' paths, then of their rows."""
    return (rows.join(_file_ranks(spark, paths), "_file")
            .withColumn(ORD, F.shiftleft("_rank", _ROW_BITS) + F.col("_pos")).drop("_file", "_rank", "_pos"))


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, which may be compressed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    where = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    stream = where.getFileSystem(conf).open(where)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(where)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))


def _readable(spark: SparkSession, uri: str) -> str:
    """The address of one file as Spark's readers take it: not percent-encoded, with glob characters escaped."""
    jvm = spark.sparkContext._jvm
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString())


def read_csv(spark: SparkSession, path: str, columns: list[str], null_tokens=("",),
             ordered: bool = True) -> DataFrame:
    """Read CSV files with a header line each and select columns by name; all values stay text.

    Every file is bound by its own header, so files may differ in the order and
    number of their columns; one that lacks a needed column is an error.  Quoted
    values keep their commas, doubled quotes and line breaks, so a file is read
    by one task, as a stream.  ``null_tokens`` lists cell texts read as missing.
    ``_ord`` follows the files' paths, then the rows of a file.  A file without
    a header has no columns and is an error too.
    """
    paths = spark.read.text(path).inputFiles()
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in paths:
        by_header.setdefault(_header(spark, file), []).append(file)
    parts = []
    for names, files in by_header.items():
        missing = sorted(set(columns) - set(names))
        if missing:
            raise ValueError(f"missing columns in {files[0]}: {missing}")
        # Positions, as a header may repeat names that aren't needed.
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
        rows = (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
                .csv([_readable(spark, f) for f in files]))
        cells = {c: F.col(f"_{names.index(c)}") for c in columns}
        parts.append(placed(rows, *(F.when(~v.isin(*null_tokens), v).alias(c) for c, v in cells.items())))
    if not parts:
        raise ValueError(f"no CSV file in {path}")
    rows = reduce(DataFrame.unionByName, parts)
    return in_source_order(spark, rows, paths) if ordered else rows.select(*columns)
