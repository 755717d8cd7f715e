"""CSV extracts: each file bound by its own header, quoted line breaks kept, missing values counted."""

import csv
import gzip

import pytest

from clinispark.plans.extracts import EXTRACTS, import_extracts
from clinispark.plans.tables import clean_from_raw
from clinispark.schemas import ORD
from clinispark.sources.tables import read_csv


def write(path, columns, rows, opener=open):
    path.parent.mkdir(parents=True, exist_ok=True)
    with opener(path, "wt", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(columns)
        out.writerows(rows)


ODD = ['a,b', 'say "hi"', "two\nlines", " padded\t", "windows\r\nbreak", "é–", "NA ", "0"]


def test_files_with_other_column_orders_and_quoted_line_breaks(spark, tmp_path):
    folder = tmp_path / "gender extracts"
    write(folder / "a.csv", ["id", "note", "x"], [(i, t, "drop") for i, t in enumerate(ODD)])
    write(folder / "b.csv", ["x", "note", "more", "id"], [("drop", t, "", 100 + i) for i, t in enumerate(ODD)])
    write(folder / "c.csv.gz", ["note", "id"], [("NA", 200), ("", 201)], gzip.open)
    found = read_csv(spark, str(folder), ["id", "note"], null_tokens=("", "NA")).orderBy(ORD).collect()
    assert [(r.id, r.note) for r in found] == (
        [(str(i), t) for i, t in enumerate(ODD)] + [(str(100 + i), t) for i, t in enumerate(ODD)]
        + [("200", None), ("201", None)])


def test_a_missing_column_is_an_error_that_names_the_file(spark, tmp_path):
    write(tmp_path / "x" / "a.csv", ["id", "note"], [(1, "a")])
    write(tmp_path / "x" / "b.csv", ["id"], [(1,)])
    with pytest.raises(ValueError, match=r"b\.csv.*note"):
        read_csv(spark, str(tmp_path / "x"), ["id", "note"])


def test_import_counts_missing_values_and_writes_tables_for_cleaning(spark, tmp_path):
    columns = {name: needed for name, (_, needed) in EXTRACTS.items()}
    values = {
        "patients": [["1.0", "F", "52", "NA"], ["2", "nan", "", "2150-01-01"], ["2", "M", "junk", ""]],
        "admissions": [["1", "10", "2150-01-01 00:00:00", "2150-01-02 00:00:00", "", "EW\nEMER.", "", "HOME", "0"]],
        "labs": [["1", "10.0", "5", "2150-01-01 01:00:00", "7", "7", "mg/dL", "1.5", "N/A", ""]],
        "prescriptions": [["1", "10", "2150-01-01 01:00:00", "", "Drug, strong", "MAIN", "5", "mg", "PO", "2.0"]],
    }
    paths = {}
    for name, rows in values.items():
        paths[name] = str(tmp_path / name)
        order = columns[name][::-1]
        write(tmp_path / name / "part.csv", order, [row[::-1] for row in rows])
    raw, report = import_extracts(spark, paths, str(tmp_path / "raw"))
    missing = {(r.table_name, r.column_name): (r.n_rows, r.n_missing) for r in report.collect()}
    assert len(missing) == sum(map(len, columns.values()))
    assert missing["patients", "gender"] == (3, 1) and missing["patients", "anchor_age"] == (3, 1)
    assert missing["patients", "dod"] == (3, 2) and missing["patients", "subject_id"] == (3, 0)
    assert missing["labs", "ref_range_upper"] == (1, 1) and missing["admissions", "admission_type"] == (1, 0)
    assert dict(raw["labs"].dtypes)["ref_range_lower"] == "double" and dict(raw["patients"].dtypes)["subject_id"] == "bigint"
    clean = clean_from_raw(raw)
    assert [r.patient_id for r in clean.patients.collect()] == [1]
    assert clean.admissions.first().admission_type == "EW\nEMER."
    assert clean.labs.count() == clean.prescriptions.count() == 1
