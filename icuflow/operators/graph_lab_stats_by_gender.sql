SELECT e.gender, COUNT(*) AS total_labs, CAST(AVG(l.sofa_score) AS DOUBLE) AS average_sofa
FROM graph_patients_and_stays e
JOIN graph_lab_events l ON l.stay_id = e.stay_id
GROUP BY e.gender
ORDER BY e.gender ASC NULLS LAST
