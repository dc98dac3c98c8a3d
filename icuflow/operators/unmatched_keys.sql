SELECT 'admissions' AS child, 'patients' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.subject_id IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.subject_id IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT c.subject_id) FILTER (c.subject_id IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = c.subject_id) AS known FROM admissions c) c
UNION ALL
SELECT 'icustays' AS child, 'admissions' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT (c.subject_id, c.hadm_id)) FILTER (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM admissions p WHERE p.subject_id = c.subject_id AND p.hadm_id = c.hadm_id) AS known FROM icustays c) c
UNION ALL
SELECT 'diagnoses_icd' AS child, 'admissions' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT (c.subject_id, c.hadm_id)) FILTER (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM admissions p WHERE p.subject_id = c.subject_id AND p.hadm_id = c.hadm_id) AS known FROM diagnoses_icd c) c
UNION ALL
SELECT 'labevents' AS child, 'admissions' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT (c.subject_id, c.hadm_id)) FILTER (c.subject_id IS NOT NULL AND c.hadm_id IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM admissions p WHERE p.subject_id = c.subject_id AND p.hadm_id = c.hadm_id) AS known FROM labevents c) c
UNION ALL
SELECT 'labevents' AS child, 'patients' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.subject_id IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.subject_id IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT c.subject_id) FILTER (c.subject_id IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = c.subject_id) AS known FROM labevents c) c
UNION ALL
SELECT 'diagnoses_icd' AS child, 'd_icd_diagnoses' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.icd_code IS NOT NULL AND c.icd_version IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.icd_code IS NOT NULL AND c.icd_version IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT (c.icd_code, c.icd_version)) FILTER (c.icd_code IS NOT NULL AND c.icd_version IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM d_icd_diagnoses p WHERE p.icd_code = c.icd_code AND p.icd_version = c.icd_version) AS known FROM diagnoses_icd c) c
UNION ALL
SELECT 'labevents' AS child, 'd_labitems' AS parent, count(*) AS row_count, count(*) FILTER (NOT (c.itemid IS NOT NULL)) AS null_key_rows,
       count(*) FILTER (c.itemid IS NOT NULL AND NOT known) AS unmatched_rows, count(DISTINCT c.itemid) FILTER (c.itemid IS NOT NULL AND NOT known) AS unmatched_keys
FROM (SELECT *, EXISTS (SELECT 1 FROM d_labitems p WHERE p.itemid = c.itemid) AS known FROM labevents c) c
