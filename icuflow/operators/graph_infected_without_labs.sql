SELECT COUNT(*) AS missing_labs
FROM (SELECT DISTINCT subject_id, stay_id FROM graph_patients_and_stays) e
JOIN graph_infections i ON i.stay_id = e.stay_id
WHERE NOT EXISTS (SELECT 1 FROM graph_lab_events l WHERE l.stay_id = e.stay_id)
