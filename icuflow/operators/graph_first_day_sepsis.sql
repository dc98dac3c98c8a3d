SELECT e.subject_id, e.stay_id, CAST(SUM(l.sofa_score) AS BIGINT) AS total_24hr_sofa
FROM (SELECT DISTINCT subject_id, stay_id FROM graph_patients_and_stays) e
JOIN _graph_stays s ON s.stay_id = e.stay_id
JOIN graph_infections i ON i.stay_id = s.stay_id
JOIN graph_lab_events l ON l.stay_id = s.stay_id
 AND l.charttime BETWEEN s.intime AND s.intime + INTERVAL 1 DAY
GROUP BY e.subject_id, e.stay_id
HAVING SUM(l.sofa_score) >= 2
