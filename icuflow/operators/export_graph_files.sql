SELECT 'icu_cohort.csv' AS file_name, COUNT(*) AS line_count FROM icu_cohort
UNION ALL SELECT 'infections.csv', COUNT(*) FROM infection_diagnoses
UNION ALL SELECT 'sofa_labs.csv', COUNT(*) FROM score_sofa_labs
