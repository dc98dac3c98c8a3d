SELECT first_careunit, COUNT(DISTINCT stay_id) AS stays,
       COUNT(DISTINCT CASE WHEN sepsis_candidate_flag = 1 THEN stay_id END) AS candidates,
       CAST(COUNT(DISTINCT CASE WHEN sepsis_candidate_flag = 1 THEN stay_id END) AS DOUBLE)
         / COUNT(DISTINCT stay_id) AS candidate_rate
FROM sepsis_candidates
GROUP BY first_careunit
