SELECT DISTINCT subject_id, gender, anchor_age, anchor_year, anchor_year_group, dod
FROM patients
WHERE subject_id IS NOT NULL
