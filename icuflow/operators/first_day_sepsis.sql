SELECT c.subject_id, c.stay_id, CAST(SUM(l.sofa_score) AS BIGINT) AS total_24hr_sofa
FROM icu_cohort c
JOIN infection_diagnoses i ON i.hadm_id = c.hadm_id
JOIN score_sofa_labs l ON l.hadm_id = c.hadm_id
 AND l.charttime BETWEEN c.intime AND c.intime + INTERVAL 24 HOUR
GROUP BY c.subject_id, c.stay_id
HAVING SUM(l.sofa_score) >= 2
