"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant computes one published query over views named after the
tables (``hosp_patients``, ``hosp_admissions``, ...).  Tests run them in
DuckDB and compare with the Spark results; they are independent
formulations, not used by the library itself.  Source order is the scan
order of each view (``row_number() OVER ()``).
"""

_STRIP = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_ISO = r"'^\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?)?$'"
_NUM = r"'^[+-]?(\d+(\.\d*)?|\.\d+)$'"


def _strip(c: str) -> str:
    return _STRIP.format(c=c)


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_ISO.format()}) "
            f"THEN try_cast({c} AS TIMESTAMP) END")


def _num(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_matches({s}, {_NUM}) THEN try_cast({s} AS DOUBLE) END"


def _id(c: str) -> str:
    s = _strip(f"CAST({c} AS VARCHAR)")
    return (f"CASE WHEN regexp_matches({s}, {_NUM}) "
            f"THEN CAST(trunc(try_cast({s} AS DECIMAL(38,18))) AS BIGINT) END")


CLEAN_TABLES_SQL = f"""
WITH p_raw AS (
  SELECT subject_id, gender, anchor_age, dod, row_number() OVER () AS _ord FROM hosp_patients),
p_dedup AS (
  SELECT subject_id, gender, anchor_age, dod, min(_ord) AS _ord FROM p_raw
  GROUP BY ALL),
patients AS (
  SELECT subject_id AS patient_id, upper({_strip('gender')}) AS gender,
         CAST(anchor_age AS INTEGER) AS age, {_ts(_strip('dod'))} AS death_date, _ord
  FROM p_dedup
  WHERE anchor_age BETWEEN 0 AND 120 AND upper({_strip('gender')}) IN ('M', 'F')),
a_raw AS (
  SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type,
         admission_location, discharge_location, hospital_expire_flag,
         row_number() OVER () AS _ord FROM hosp_admissions),
a_dedup AS (SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type,
         admission_location, discharge_location, hospital_expire_flag, min(_ord) AS _ord
  FROM a_raw GROUP BY ALL),
a_typed AS (
  SELECT subject_id AS patient_id, hadm_id AS admission_id,
         {_ts(_strip('admittime'))} AS admit_time, {_ts(_strip('dischtime'))} AS discharge_time,
         {_ts(_strip('deathtime'))} AS death_time, {_strip('admission_type')} AS admission_type,
         {_strip('admission_location')} AS admission_location,
         {_strip('discharge_location')} AS discharge_location,
         CAST(coalesce(hospital_expire_flag, 0) AS INTEGER) AS hospital_expired, _ord
  FROM a_dedup),
admissions_unlinked AS (
  SELECT * FROM a_typed
  WHERE patient_id IS NOT NULL AND admission_id IS NOT NULL AND admit_time IS NOT NULL
    AND (discharge_time IS NULL OR discharge_time >= admit_time)),
admissions AS (
  SELECT * FROM admissions_unlinked
  WHERE patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)),
l_raw AS (
  SELECT subject_id, hadm_id, itemid, charttime, value, valuenum, valueuom, ref_range_lower,
         ref_range_upper, flag, row_number() OVER () AS _ord FROM hosp_labevents),
l_dedup AS (
  SELECT subject_id, hadm_id, itemid, charttime, value, valuenum, valueuom, ref_range_lower,
         ref_range_upper, flag, min(_ord) AS _ord
  FROM l_raw WHERE valuenum IS NOT NULL GROUP BY ALL),
labs_unlinked AS (
  SELECT subject_id AS patient_id, {_id('hadm_id')} AS admission_id, itemid AS lab_item_id,
         {_ts(_strip('charttime'))} AS observation_time, {_strip('value')} AS value,
         {_num('valuenum')} AS valuenum, lower({_strip('valueuom')}) AS unit,
         ref_range_lower, ref_range_upper, {_strip('flag')} AS flag, _ord
  FROM l_dedup
  WHERE subject_id IS NOT NULL AND {_id('hadm_id')} IS NOT NULL AND itemid IS NOT NULL),
labs AS (
  SELECT * FROM labs_unlinked
  WHERE admission_id IN (SELECT admission_id FROM admissions)),
r_raw AS (
  SELECT subject_id, hadm_id, starttime, stoptime, drug, drug_type, dose_val_rx, dose_unit_rx,
         route, doses_per_24_hrs, row_number() OVER () AS _ord FROM hosp_prescriptions),
r_dedup AS (
  SELECT subject_id, hadm_id, starttime, stoptime, drug, drug_type, dose_val_rx, dose_unit_rx,
         route, doses_per_24_hrs, min(_ord) AS _ord
  FROM r_raw WHERE dose_val_rx IS NOT NULL GROUP BY ALL),
r_typed AS (
  SELECT subject_id AS patient_id, hadm_id AS admission_id,
         {_ts(_strip('starttime'))} AS med_start_time, {_ts(_strip('stoptime'))} AS med_stop_time,
         {_strip('drug_type')} AS drug_type, {_strip('drug')} AS drug,
         {_num('dose_val_rx')} AS dose_value, lower({_strip('dose_unit_rx')}) AS dose_unit,
         doses_per_24_hrs, lower({_strip('route')}) AS route, _ord
  FROM r_dedup),
prescriptions_unlinked AS (
  SELECT * FROM r_typed
  WHERE patient_id IS NOT NULL AND admission_id IS NOT NULL AND drug IS NOT NULL AND drug <> ''
    AND dose_value > 0
    AND (med_stop_time IS NULL OR (med_start_time IS NOT NULL AND med_stop_time >= med_start_time))),
prescriptions AS (
  SELECT * FROM prescriptions_unlinked
  WHERE admission_id IN (SELECT admission_id FROM admissions)),
store AS (
  SELECT composition_id, ehr_id, admission_id, committed_at, composition,
         {_id('admission_id')} AS admission_number
  FROM ehr_compositions WHERE template_id = 'Inpatient_Encounter')
"""

CLEAN_PATIENTS_SQL = CLEAN_TABLES_SQL + "SELECT patient_id, gender, age, death_date FROM patients"

CLEAN_ADMISSIONS_SQL = CLEAN_TABLES_SQL + """
SELECT patient_id, admission_id, admit_time, discharge_time, death_time, admission_type,
       admission_location, discharge_location, hospital_expired FROM admissions"""

CLEAN_LABS_SQL = CLEAN_TABLES_SQL + """
SELECT patient_id, admission_id, lab_item_id, observation_time, value, valuenum, unit,
       ref_range_lower, ref_range_upper, flag FROM labs"""

CLEAN_PRESCRIPTIONS_SQL = CLEAN_TABLES_SQL + """
SELECT patient_id, admission_id, med_start_time, med_stop_time, drug_type, drug, dose_value,
       dose_unit, doses_per_24_hrs, route FROM prescriptions"""

SOURCE_TOTALS_SQL = CLEAN_TABLES_SQL + """
SELECT 'patients' AS entity, count(DISTINCT patient_id) AS n FROM patients
UNION ALL SELECT 'admissions', count(DISTINCT admission_id) FROM admissions
UNION ALL SELECT 'labs', count(*) FROM labs
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions"""

ADMISSIONS_PER_PATIENT_SQL = CLEAN_TABLES_SQL + """
SELECT patient_id, count(DISTINCT admission_id) AS n_admissions
FROM admissions WHERE patient_id IS NOT NULL GROUP BY patient_id"""

EVENTS_PER_ADMISSION_SQL = CLEAN_TABLES_SQL + """
SELECT 'lab' AS kind, admission_id, count(*) AS n_rows FROM labs
WHERE admission_id IS NOT NULL GROUP BY admission_id
UNION ALL
SELECT 'medication', admission_id, count(*) FROM prescriptions
WHERE admission_id IS NOT NULL GROUP BY admission_id"""

ENCOUNTER_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT a.admission_id, a.admit_time AS start_time, coalesce(a.discharge_time, a.admit_time) AS end_time,
       coalesce(l.n, 0) AS n_labs, coalesce(r.n, 0) AS n_meds
FROM admissions a
LEFT JOIN (SELECT admission_id, count(*) AS n FROM labs GROUP BY 1) l USING (admission_id)
LEFT JOIN (SELECT admission_id, count(*) AS n FROM prescriptions GROUP BY 1) r USING (admission_id)"""

FIRST_CHILDREN_PER_ADMISSION_SQL = CLEAN_TABLES_SQL + """
SELECT kind, admission_id, pos, item, item_time FROM (
  SELECT 'lab' AS kind, admission_id, CAST(lab_item_id AS VARCHAR) AS item,
         observation_time AS item_time,
         row_number() OVER (PARTITION BY admission_id ORDER BY _ord) AS pos FROM labs
  UNION ALL
  SELECT 'medication', admission_id, drug, med_start_time,
         row_number() OVER (PARTITION BY admission_id ORDER BY _ord) FROM prescriptions)
WHERE pos <= 3"""

DUPLICATE_KEYS_REPORT_SQL = CLEAN_TABLES_SQL + """
SELECT 'patients' AS table_name, patient_id AS key_value, count(*) AS n_rows, count(*) - 1 AS surplus
FROM patients GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'admissions', admission_id, count(*), count(*) - 1
FROM admissions GROUP BY admission_id HAVING count(*) > 1"""

TIME_ORDER_VIOLATIONS_SQL = f"""
SELECT DISTINCT hadm_id, subject_id, {_ts(_strip('admittime'))} AS admit_time,
       {_ts(_strip('dischtime'))} AS discharge_time
FROM hosp_admissions
WHERE {_ts(_strip('dischtime'))} < {_ts(_strip('admittime'))}"""

AUDIT_SOURCE_ANOMALIES_SQL = CLEAN_TABLES_SQL + """
SELECT 1 AS seq, 'patients_missing_id' AS "check", count(*) FILTER (WHERE patient_id IS NULL) AS n
FROM patients
UNION ALL
SELECT 2, 'admissions_missing_ids',
       count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE admission_id IS NULL)
FROM admissions
UNION ALL
SELECT 3, 'nonpositive_doses', count(*) FILTER (WHERE dose_value <= 0) FROM prescriptions"""

LOADED_ADMISSION_IDS_SQL = r"""
SELECT DISTINCT CAST(trim(admission_id) AS BIGINT) AS admission_id
FROM ehr_compositions
WHERE template_id = 'Inpatient_Encounter' AND regexp_matches(trim(admission_id), '^-?\d+$')"""

SKIP_LOADED_SQL = CLEAN_TABLES_SQL + r"""
SELECT DISTINCT admission_id, patient_id FROM admissions
WHERE admission_id NOT IN (
  SELECT CAST(trim(admission_id) AS BIGINT) FROM ehr_compositions
  WHERE template_id = 'Inpatient_Encounter' AND regexp_matches(trim(admission_id), '^-?\d+$'))"""

ATTACH_EHR_ID_SQL = CLEAN_TABLES_SQL + """
SELECT a.admission_id, a.patient_id, r.ehr_id
FROM admissions a JOIN ehr_registry r ON a.patient_id = r.patient_id
WHERE a.patient_id IN (SELECT patient_id FROM patients)"""

SHARED_ADMISSIONS_SQL = CLEAN_TABLES_SQL + """
SELECT DISTINCT admission_id FROM admissions
WHERE admission_id IN (SELECT admission_number FROM store WHERE admission_number IS NOT NULL)"""

REGISTRY_GAPS_SQL = CLEAN_TABLES_SQL + """
SELECT p.patient_id, coalesce(c.n, 0) AS n_admissions
FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL) p
LEFT JOIN (SELECT patient_id, count(*) AS n FROM admissions GROUP BY 1) c USING (patient_id)
WHERE p.patient_id NOT IN (SELECT patient_id FROM ehr_registry)"""

STALE_REGISTRY_ENTRIES_SQL = CLEAN_TABLES_SQL + """
SELECT r.patient_id, r.ehr_id, coalesce(d.n, 0) AS n_documents
FROM ehr_registry r
LEFT JOIN (SELECT ehr_id, count(*) AS n FROM ehr_compositions GROUP BY 1) d USING (ehr_id)
WHERE r.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)"""

STORE_DUPLICATE_DOCUMENTS_SQL = CLEAN_TABLES_SQL + """
SELECT admission_number AS admission_id, count(*) AS n_documents,
       arg_min(composition_id, (committed_at, composition_id)) AS first_composition_id
FROM store WHERE admission_number IS NOT NULL
GROUP BY admission_number HAVING count(*) > 1"""

ORPHAN_DOCUMENTS_SQL = CLEAN_TABLES_SQL + """
SELECT composition_id, 'unknown_ehr' AS reason FROM store
WHERE ehr_id NOT IN (SELECT ehr_id FROM ehr_registry)
UNION
SELECT composition_id, 'unknown_admission' FROM store
WHERE admission_number IS NULL
   OR admission_number NOT IN (SELECT admission_id FROM admissions)"""

RESOLVE_PATIENT_SQL = CLEAN_TABLES_SQL + """
SELECT s.composition_id, s.ehr_id, r.patient_id, s.admission_number
FROM store s
LEFT JOIN (SELECT ehr_id, min(patient_id) AS patient_id FROM ehr_registry
           WHERE patient_id IN (SELECT patient_id FROM patients) GROUP BY ehr_id) r
USING (ehr_id)"""

EMPTY_COMPOSITIONS_SQL = """
SELECT composition_id, admission_id FROM ehr_compositions
WHERE template_id = 'Inpatient_Encounter'
  AND coalesce(json_array_length(json_extract(composition, '$.content')), 0) = 0"""

READMISSIONS_SQL = CLEAN_TABLES_SQL + """,
stays AS (SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY _ord) = 1)
SELECT d.admission_id, d.patient_id, n.admission_id, floor(epoch(n.admit_time - d.discharge_time) / 86400)::INTEGER,
       coalesce(n.admit_time <= d.discharge_time + INTERVAL 720 HOUR, false)
FROM stays d LEFT JOIN stays n
  ON n.patient_id = d.patient_id AND n.admission_id <> d.admission_id AND n.admit_time >= d.discharge_time
WHERE d.discharge_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.admission_id ORDER BY n.admit_time, n.admission_id) = 1"""

LAB_CHANGE_AFTER_DRUG_SQL = CLEAN_TABLES_SQL + """,
starts AS (
  SELECT admission_id, lower(drug) AS drug, min(med_start_time) AS start FROM prescriptions
  WHERE med_start_time IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT admission_id, drug, lab_item_id, nullif(unit, '') AS unit, valuenum, observation_time < start AS earlier,
         rank() OVER (PARTITION BY admission_id, drug, lab_item_id, nullif(unit, ''), observation_time < start
                      ORDER BY abs(epoch(observation_time - start))) AS distance
  FROM labs JOIN starts USING (admission_id) WHERE observation_time IS NOT NULL AND valuenum IS NOT NULL),
cases AS (
  SELECT drug, lab_item_id, unit, min(valuenum) FILTER (earlier) AS before, min(valuenum) FILTER (NOT earlier) AS after
  FROM pairs WHERE distance = 1 GROUP BY admission_id, drug, lab_item_id, unit)
SELECT drug, lab_item_id, unit, count(*), avg(before), avg(after), count(*) FILTER (after > before),
       count(*) FILTER (after < before)
FROM cases WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL = {
    "clean_patients": CLEAN_PATIENTS_SQL,
    "clean_admissions": CLEAN_ADMISSIONS_SQL,
    "clean_labs": CLEAN_LABS_SQL,
    "clean_prescriptions": CLEAN_PRESCRIPTIONS_SQL,
    "source_totals": SOURCE_TOTALS_SQL,
    "admissions_per_patient": ADMISSIONS_PER_PATIENT_SQL,
    "events_per_admission": EVENTS_PER_ADMISSION_SQL,
    "encounter_summary": ENCOUNTER_SUMMARY_SQL,
    "first_children_per_admission": FIRST_CHILDREN_PER_ADMISSION_SQL,
    "duplicate_keys_report": DUPLICATE_KEYS_REPORT_SQL,
    "time_order_violations": TIME_ORDER_VIOLATIONS_SQL,
    "audit_source_anomalies": AUDIT_SOURCE_ANOMALIES_SQL,
    "loaded_admission_ids": LOADED_ADMISSION_IDS_SQL,
    "skip_loaded": SKIP_LOADED_SQL,
    "attach_ehr_id": ATTACH_EHR_ID_SQL,
    "shared_admissions": SHARED_ADMISSIONS_SQL,
    "registry_gaps": REGISTRY_GAPS_SQL,
    "stale_registry_entries": STALE_REGISTRY_ENTRIES_SQL,
    "store_duplicate_documents": STORE_DUPLICATE_DOCUMENTS_SQL,
    "orphan_documents": ORPHAN_DOCUMENTS_SQL,
    "resolve_patient": RESOLVE_PATIENT_SQL,
    "empty_compositions": EMPTY_COMPOSITIONS_SQL,
    "readmissions": READMISSIONS_SQL,
    "lab_change_after_drug": LAB_CHANGE_AFTER_DRUG_SQL,
}
