SELECT COUNT(DISTINCT c.subject_id) AS missing_labs
FROM icu_cohort c
JOIN infection_diagnoses i ON i.hadm_id = c.hadm_id
LEFT JOIN score_sofa_labs l ON l.hadm_id = c.hadm_id
WHERE l.hadm_id IS NULL
