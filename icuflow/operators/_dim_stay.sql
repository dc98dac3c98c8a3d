SELECT sha256(CAST(stay_id AS VARCHAR)) AS stay_sk, stay_id, subject_id, hadm_id, first_careunit, last_careunit,
       intime, outtime, los
FROM icu_cohort
WHERE stay_id IS NOT NULL
