SELECT subject_id, hadm_id, stay_id, total_sofa_score, baseline_score, total_sofa_score - baseline_score AS score_rise, infection_flag,
       CAST(infection_flag = 1 AND total_sofa_score - baseline_score >= 2 AS INTEGER) AS acute_sepsis_flag
FROM (
  SELECT DISTINCT s.subject_id, s.hadm_id, s.stay_id,
         CAST(coalesce(w.renal_score, 0) + coalesce(w.liver_score, 0) + coalesce(w.coag_score, 0) + coalesce(w.resp_score, 0) AS INTEGER) AS total_sofa_score,
         CAST(coalesce(b.score, 0) AS INTEGER) AS baseline_score,
         CAST(i.hadm_id IS NOT NULL AS INTEGER) AS infection_flag
  FROM clean_icustays s
  LEFT JOIN worst_component_scores w ON w.subject_id = s.subject_id AND w.hadm_id = s.hadm_id
  LEFT JOIN _admission_baselines b ON b.subject_id = s.subject_id AND b.hadm_id = s.hadm_id
  LEFT JOIN infected_admissions i ON i.subject_id = s.subject_id AND i.hadm_id = s.hadm_id
)
