SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, t.charttime,
       coalesce(max(l.sofa_score) FILTER (l.sofa_component = 'renal_creatinine'), 0)
       + coalesce(max(l.sofa_score) FILTER (l.sofa_component = 'liver_bilirubin'), 0)
       + coalesce(max(l.sofa_score) FILTER (l.sofa_component = 'coag_platelets'), 0)
       + coalesce(max(l.sofa_score) FILTER (l.sofa_component = 'resp_pao2'), 0) AS score
FROM clean_icustays s
JOIN infected_admissions i ON s.subject_id = i.subject_id AND s.hadm_id = i.hadm_id
JOIN score_sofa_labs t ON s.subject_id = t.subject_id AND s.hadm_id = t.hadm_id AND t.charttime BETWEEN s.intime AND s.outtime
JOIN score_sofa_labs l ON t.subject_id = l.subject_id AND t.hadm_id = l.hadm_id
 AND l.charttime BETWEEN t.charttime - INTERVAL 24 HOUR AND t.charttime
GROUP BY s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, t.charttime
