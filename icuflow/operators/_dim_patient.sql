SELECT sha256(CAST(subject_id AS VARCHAR)) AS patient_sk, subject_id, MAX(gender) AS gender,
       MAX(anchor_age) AS anchor_age, MAX(anchor_year) AS anchor_year, MAX(anchor_year_group) AS anchor_year_group,
       MAX(race) AS race
FROM icu_cohort
WHERE subject_id IS NOT NULL
GROUP BY subject_id
