SELECT 'PATIENTS_CLEAN' AS "check", COUNT(*) AS value FROM clean_patients
UNION ALL SELECT 'ADMISSIONS_CLEAN', COUNT(*) FROM clean_admissions
UNION ALL SELECT 'ICUSTAYS_CLEAN', COUNT(*) FROM clean_icustays
UNION ALL SELECT 'DIAGNOSES_CLEAN', COUNT(*) FROM clean_diagnoses
UNION ALL SELECT 'null_subject_ids', COUNT(*) FROM clean_patients WHERE subject_id IS NULL
UNION ALL SELECT 'null_hadm_ids', COUNT(*) FROM clean_admissions WHERE hadm_id IS NULL
UNION ALL SELECT 'null_stay_ids', COUNT(*) FROM clean_icustays WHERE stay_id IS NULL
