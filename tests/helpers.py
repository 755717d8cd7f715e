"""Small builders of raw and clean frames for tests."""

from clinispark.schemas import ORD, RAW_SCHEMAS


def raw_frame(spark, name, rows):
    """A raw extract from dicts (absent columns null) with ``_ord`` = list position."""
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) + (i,) for i, r in enumerate(rows)]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return spark.createDataFrame(data, f"{ddl}, {ORD} long")


def sorted_rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def count_where(df, cond):
    return df.where(cond).count()

