SELECT c.sepsis_candidate_flag, COUNT(DISTINCT c.stay_id) AS stays,
       COUNT(DISTINCT CASE WHEN a.deathtime IS NOT NULL THEN c.stay_id END) AS deaths,
       CAST(COUNT(DISTINCT CASE WHEN a.deathtime IS NOT NULL THEN c.stay_id END) AS DOUBLE)
         / COUNT(DISTINCT c.stay_id) AS death_rate
FROM sepsis_candidates c
LEFT JOIN _dim_admission a ON a.hadm_id = c.hadm_id
GROUP BY c.sepsis_candidate_flag
