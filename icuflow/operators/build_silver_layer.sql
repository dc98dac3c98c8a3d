SELECT 'patients_clean' AS table_name, COUNT(*) AS row_count FROM clean_patients
UNION ALL SELECT 'admissions_clean', COUNT(*) FROM clean_admissions
UNION ALL SELECT 'icustays_clean', COUNT(*) FROM clean_icustays
UNION ALL SELECT 'diagnoses_clean', COUNT(*) FROM clean_diagnoses
UNION ALL SELECT 'infection_diagnosis_clean', COUNT(*) FROM infection_diagnoses
UNION ALL SELECT 'labevents_sofa_clean', COUNT(*) FROM clean_sofa_labs
UNION ALL SELECT 'icu_cohort_clean', COUNT(*) FROM icu_cohort
