import datetime as dt

from clinispark.operators import cleaning as C
from tests.helpers import raw_frame, sorted_rows


def patients(spark):
    # Made-up patient rows with the kinds of noise the extracts carry.
    return raw_frame(spark, "hosp_patients", [
        {"subject_id": 1, "gender": "F", "anchor_age": 52, "dod": None},
        {"subject_id": 1, "gender": "F", "anchor_age": 52, "dod": None},        # exact copy
        {"subject_id": 1, "gender": " F\t", "anchor_age": 52, "dod": None},     # white-space twin
        {"subject_id": 2, "gender": "m ", "anchor_age": 0, "dod": "2150-03-04"},
        {"subject_id": 3, "gender": "Male", "anchor_age": 40},
        {"subject_id": 4, "gender": "U", "anchor_age": 40},
        {"subject_id": 5, "gender": None, "anchor_age": 40},
        {"subject_id": 6, "gender": "F", "anchor_age": 121},
        {"subject_id": 7, "gender": "F", "anchor_age": -1},
        {"subject_id": 8, "gender": "F", "anchor_age": None},
        {"subject_id": None, "gender": "M", "anchor_age": 120, "dod": "unknown"},
        {"subject_id": 9, "gender": " f ", "anchor_age": 30, "dod": ""},
    ])


def test_clean_patients_rules(spark):
    out = C.clean_patients(patients(spark))
    rows = sorted_rows(out, "patient_id", "gender", "age", "death_date")
    assert rows == [
        (1, "F", 52, None), (1, "F", 52, None),
        (2, "M", 0, dt.datetime(2150, 3, 4)),
        (9, "F", 30, None),
        (None, "M", 120, None),
    ]


def admissions(spark):
    # Made-up admission rows: copies, changed repeats, junk and reversed times.
    return raw_frame(spark, "hosp_admissions", [
        {"subject_id": 1, "hadm_id": 10, "admittime": "2150-01-01 10:00:00",
         "dischtime": "2150-01-02 10:00:00", "admission_type": " URGENT ", "hospital_expire_flag": None},
        {"subject_id": 1, "hadm_id": 10, "admittime": "2150-01-01 10:00:00",
         "dischtime": "2150-01-02 10:00:00", "admission_type": " URGENT ", "hospital_expire_flag": None},
        {"subject_id": 1, "hadm_id": 10, "admittime": "2150-01-01 10:00:00",
         "dischtime": "2150-01-02 10:00:00", "admission_type": "ELECTIVE", "hospital_expire_flag": 2},
        {"subject_id": 2, "hadm_id": 11, "admittime": "2150-01-01T08:00:00", "dischtime": None},
        {"subject_id": 2, "hadm_id": 12, "admittime": "2150-01-05 08:00:00",
         "dischtime": "2150-01-04 08:00:00"},
        {"subject_id": 2, "hadm_id": 13, "admittime": "unknown"},
        {"subject_id": None, "hadm_id": 14, "admittime": "2150-01-01 08:00:00"},
        {"subject_id": 77, "hadm_id": 15, "admittime": "2150-01-01 08:00:00"},
        {"subject_id": 2, "hadm_id": None, "admittime": "2150-01-01 08:00:00"},
        {"subject_id": 2, "hadm_id": 16, "admittime": "2150-01-01 08:00:00",
         "dischtime": "2150-01-01 08:00:00", "admission_type": "   "},
    ])


def test_clean_admissions_rules(spark):
    pats = C.clean_patients(patients(spark))
    out = C.clean_admissions(admissions(spark), pats)
    rows = sorted_rows(out, "admission_id", "admission_type", "hospital_expired", "discharge_time")
    assert rows == [
        (10, "ELECTIVE", 2, dt.datetime(2150, 1, 2, 10)),
        (10, "URGENT", 0, dt.datetime(2150, 1, 2, 10)),
        (11, None, 0, None),
        (16, "", 0, dt.datetime(2150, 1, 1, 8)),
    ]


def test_clean_labs_rules(spark):
    pats = C.clean_patients(patients(spark))
    adm = C.clean_admissions(admissions(spark), pats)
    # Made-up lab rows: float-shaped and junk admission ids, junk numbers, unit noise.
    labs = raw_frame(spark, "hosp_labevents", [
        {"labevent_id": 1, "subject_id": 1, "hadm_id": "10", "itemid": 500, "valuenum": "5.2",
         "valueuom": " MG/dL ", "charttime": "2150-01-01 11:00:00.000", "flag": "abnormal "},
        {"labevent_id": 1, "subject_id": 1, "hadm_id": "10", "itemid": 500, "valuenum": "5.2",
         "valueuom": " MG/dL ", "charttime": "2150-01-01 11:00:00.000", "flag": "abnormal "},
        {"labevent_id": 2, "subject_id": 9, "hadm_id": "11.0", "itemid": 501, "valuenum": "abc"},
        {"labevent_id": 3, "subject_id": 1, "hadm_id": "10", "itemid": 502, "valuenum": None},
        {"labevent_id": 4, "subject_id": 1, "hadm_id": "", "itemid": 503, "valuenum": "1"},
        {"labevent_id": 5, "subject_id": 1, "hadm_id": "-1", "itemid": 503, "valuenum": "1"},
        {"labevent_id": 6, "subject_id": 1, "hadm_id": "12", "itemid": 503, "valuenum": "1"},
        {"labevent_id": 7, "subject_id": 1, "hadm_id": "16", "itemid": 504, "valuenum": " 5,2 ",
         "charttime": "unknown"},
    ])
    out = C.clean_labs(labs, adm)
    rows = sorted_rows(out, "admission_id", "lab_item_id", "valuenum", "unit", "flag",
                       "observation_time")
    assert rows == [
        (10, 500, 5.2, "mg/dl", "abnormal", dt.datetime(2150, 1, 1, 11)),
        (11, 501, None, None, None, None),
        (16, 504, None, None, None, None),
    ]


def test_clean_prescriptions_rules(spark):
    pats = C.clean_patients(patients(spark))
    adm = C.clean_admissions(admissions(spark), pats)
    base = {"subject_id": 1, "hadm_id": 10, "drug": "Aspirin", "dose_val_rx": "5",
            "starttime": "2150-01-01 10:00:00", "stoptime": "2150-01-01 12:00:00"}
    # Made-up orders: junk doses, missing drugs, stop before start or without start.
    rows = [
        dict(base),
        dict(base, dose_val_rx="1-2"), dict(base, dose_val_rx="1,000"), dict(base, dose_val_rx="0"),
        dict(base, dose_val_rx="-5"), dict(base, dose_val_rx="5d"), dict(base, dose_val_rx="nan"),
        dict(base, dose_val_rx=""), dict(base, dose_val_rx=None),
        dict(base, drug=None), dict(base, drug="   "),
        dict(base, starttime=None),
        dict(base, starttime=None, stoptime=None, drug=" ASPIRIN ", route=" PO ", dose_unit_rx="MG"),
        dict(base, stoptime="2150-01-01 09:00:00"),
        dict(base, hadm_id=12),
    ]
    out = C.clean_prescriptions(raw_frame(spark, "hosp_prescriptions", rows), adm)
    got = sorted_rows(out, "drug", "dose_value", "route", "dose_unit", "med_start_time")
    assert got == [
        ("ASPIRIN", 5.0, "po", "mg", None),
        ("Aspirin", 5.0, None, None, dt.datetime(2150, 1, 1, 10)),
    ]


def test_cleaning_keeps_source_order_column(spark):
    out = C.clean_patients(patients(spark))
    assert "_ord" in out.columns
    firsts = {r.patient_id: r._ord for r in out.where("patient_id = 1").collect()}
    assert min(r._ord for r in out.where("patient_id = 1").collect()) == 0 and firsts
