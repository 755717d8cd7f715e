"""Helpers shared by the operators: columns computed from Arrow batches, and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clinispark.session import fresh_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``df`` that are none of ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def with_computed(df: DataFrame, inputs: Sequence[str], compute: Callable, schema: str,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``schema``, computed batch by batch in Python.

    ``compute`` gets one Arrow array for each of ``inputs`` and returns one
    list or array for each new column.  Only the columns in ``keep`` (default:
    all) come back with them; a kept column that is named like a new one gives
    way to it.
    """
    new = T.StructType.fromDDL(schema)
    kept = [c for c in others(df, new.names) if keep is None or c in keep]
    passed = kept + [c for c in dict.fromkeys(inputs) if c not in kept]
    places = [passed.index(c) for c in inputs]
    n_kept = len(kept)
    names = kept + new.names
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches):
        for batch in batches:
            made = compute(*(batch.column(i) for i in places))
            arrays = [batch.column(i) for i in range(n_kept)]
            arrays += [v if isinstance(v, pa.Array) else pa.array(v, t)
                       for v, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    out = T.StructType([df.schema[c] for c in kept] + new.fields)
    return df.select(*map(column, passed)).mapInArrow(run, out)


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow array as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def stored(df: DataFrame, label: str, **options) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the written rows, so they survive lost executors and
    nothing before them runs twice.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: The column that :func:`numbered` adds.
ROW = "__row_number"


def numbered(df: DataFrame, label: str) -> DataFrame:
    """``df``, stored, with an id of its own for each row, whatever its key is.

    The ids are written with the rows, so all later steps see the same ones.
    """
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), label)
