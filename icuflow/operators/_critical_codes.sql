SELECT DISTINCT c.subject_id, i.icd_code
FROM icu_cohort c
JOIN infection_diagnoses i ON i.hadm_id = c.hadm_id
JOIN score_sofa_labs l ON l.hadm_id = c.hadm_id AND l.sofa_score = 4
