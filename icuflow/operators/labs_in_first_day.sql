SELECT c.subject_id, c.stay_id, c.intime, l.labevent_id, l.sofa_component, l.charttime, l.sofa_score
FROM icu_cohort c
JOIN score_sofa_labs l ON c.hadm_id = l.hadm_id
 AND l.charttime BETWEEN c.intime AND c.intime + INTERVAL 24 HOUR
