SELECT sha256(CAST(hadm_id AS VARCHAR)) AS admission_sk, hadm_id, MAX(admittime) AS admittime,
       MAX(dischtime) AS dischtime, MAX(deathtime) AS deathtime, MAX(admission_type) AS admission_type,
       MAX(admission_location) AS admission_location, MAX(discharge_location) AS discharge_location,
       MAX(insurance) AS insurance, MAX(language) AS language, MAX(marital_status) AS marital_status
FROM icu_cohort
WHERE hadm_id IS NOT NULL
GROUP BY hadm_id
