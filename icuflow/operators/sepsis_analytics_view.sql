SELECT c.*, p.gender, p.anchor_age, p.race, a.admission_type, a.dischtime, a.deathtime,
       CAST(CASE WHEN a.deathtime IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS died
FROM sepsis_candidates c
LEFT JOIN _dim_patient p ON p.subject_id = c.subject_id
LEFT JOIN _dim_admission a ON a.hadm_id = c.hadm_id
