SELECT subject_id, hadm_id, stay_id, intime, outtime, hour, score_time,
       renal_score, liver_score, coag_score, resp_score,
       CAST(coalesce(renal_score, 0) + coalesce(liver_score, 0) + coalesce(coag_score, 0) + coalesce(resp_score, 0) AS INTEGER)
         AS total_score
FROM (
  SELECT h.subject_id, h.hadm_id, h.stay_id, h.intime, h.outtime, h.hour, h.score_time,
         CAST(max(l.sofa_score) FILTER (l.sofa_component = 'renal_creatinine') AS INTEGER) AS renal_score,
         CAST(max(l.sofa_score) FILTER (l.sofa_component = 'liver_bilirubin') AS INTEGER) AS liver_score,
         CAST(max(l.sofa_score) FILTER (l.sofa_component = 'coag_platelets') AS INTEGER) AS coag_score,
         CAST(max(l.sofa_score) FILTER (l.sofa_component = 'resp_pao2') AS INTEGER) AS resp_score
  FROM _stay_hours h
  LEFT JOIN score_sofa_labs l ON h.subject_id = l.subject_id AND h.hadm_id = l.hadm_id
   AND l.charttime BETWEEN h.score_time - INTERVAL 24 HOUR AND h.score_time
  GROUP BY ALL
)
