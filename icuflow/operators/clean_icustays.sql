SELECT DISTINCT subject_id, hadm_id, stay_id, first_careunit, last_careunit, intime, outtime, los
FROM icustays
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND stay_id IS NOT NULL
