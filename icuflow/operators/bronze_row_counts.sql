SELECT 'PATIENTS' AS tbl, COUNT(*) AS row_count FROM patients
UNION ALL SELECT 'ADMISSIONS', COUNT(*) FROM admissions
UNION ALL SELECT 'DIAGNOSES_ICD', COUNT(*) FROM diagnoses_icd
UNION ALL SELECT 'D_ICD_DIAGNOSES', COUNT(*) FROM d_icd_diagnoses
UNION ALL SELECT 'LABEVENTS', COUNT(*) FROM labevents
UNION ALL SELECT 'D_LABITEMS', COUNT(*) FROM d_labitems
UNION ALL SELECT 'ICUSTAYS', COUNT(*) FROM icustays
UNION ALL SELECT 'D_ITEMS', COUNT(*) FROM d_items
