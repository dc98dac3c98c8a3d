SELECT total_sofa_score, COUNT(DISTINCT stay_id) AS stays
FROM sepsis_candidates
GROUP BY total_sofa_score
