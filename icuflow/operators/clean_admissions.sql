SELECT DISTINCT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admission_location,
       discharge_location, insurance, language, marital_status, race
FROM admissions
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
