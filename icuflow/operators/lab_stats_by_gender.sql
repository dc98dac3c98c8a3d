SELECT c.gender, COUNT(l.itemid) AS total_labs, CAST(AVG(l.sofa_score) AS DOUBLE) AS average_sofa
FROM icu_cohort c
JOIN score_sofa_labs l ON c.hadm_id = l.hadm_id
GROUP BY c.gender
ORDER BY c.gender ASC NULLS LAST
