SELECT 'patient' AS entity, subject_id AS key_id, COUNT(*) AS row_count
FROM clean_patients GROUP BY subject_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stay' AS entity, stay_id AS key_id, COUNT(*) AS row_count
FROM clean_icustays GROUP BY stay_id HAVING COUNT(*) > 1
