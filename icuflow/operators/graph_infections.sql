SELECT s.stay_id, i.hadm_id, i.icd_code, i.diagnosis_title
FROM infection_diagnoses i
JOIN _graph_stays s ON s.hadm_id = i.hadm_id
