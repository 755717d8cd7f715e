"""Queries that SQL can state exactly, compared with DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from clinispark.plans import queries as Q
from clinispark.plans.reference_sql import REFERENCE_SQL

TABLES = ["hosp_patients", "hosp_admissions", "hosp_labevents", "hosp_prescriptions",
          "ehr_registry", "ehr_compositions", "aql_result_sets", "template_constraints"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is absent")
    return path


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    expected = _rows(_duck(folder).execute(REFERENCE_SQL[name]).fetchall())
    got = _rows(getattr(Q, name)(spark, folder).collect())
    assert got == expected
