SELECT s.subject_id, s.hadm_id, s.stay_id, c.intime, c.outtime, c.first_careunit, c.last_careunit,
       s.renal_score, s.liver_score, s.coag_score, s.resp_score, s.total_sofa_score,
       CAST(CASE WHEN i.hadm_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS infection_flag,
       CAST(CASE WHEN i.hadm_id IS NOT NULL AND s.total_sofa_score >= 2 THEN 1 ELSE 0 END AS INTEGER)
         AS sepsis_candidate_flag
FROM sofa_stay_summary s
JOIN icu_cohort c ON s.subject_id = c.subject_id AND s.hadm_id = c.hadm_id AND s.stay_id = c.stay_id
LEFT JOIN infected_admissions i ON s.subject_id = i.subject_id AND s.hadm_id = i.hadm_id
