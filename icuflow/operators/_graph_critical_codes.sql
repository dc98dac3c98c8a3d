SELECT DISTINCT e.subject_id, i.icd_code
FROM (SELECT DISTINCT subject_id, stay_id FROM graph_patients_and_stays) e
JOIN graph_infections i ON i.stay_id = e.stay_id
JOIN graph_lab_events l ON l.stay_id = e.stay_id AND l.sofa_score = 4
