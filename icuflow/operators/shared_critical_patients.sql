SELECT COUNT(DISTINCT a.subject_id) AS matched_patients
FROM _critical_codes a
JOIN _critical_codes b ON a.icd_code = b.icd_code AND b.subject_id < a.subject_id
