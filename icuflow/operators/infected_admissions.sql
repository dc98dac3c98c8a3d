SELECT DISTINCT subject_id, hadm_id FROM infection_diagnoses
