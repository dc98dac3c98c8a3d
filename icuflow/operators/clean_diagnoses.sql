SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version, dd.long_title AS diagnosis_title
FROM diagnoses_icd d
LEFT JOIN d_icd_diagnoses dd ON d.icd_code = dd.icd_code AND d.icd_version = dd.icd_version
WHERE d.subject_id IS NOT NULL AND d.hadm_id IS NOT NULL
