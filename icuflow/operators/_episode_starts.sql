SELECT DISTINCT subject_id, hadm_id, charttime AS started_at
FROM score_sofa_labs s
WHERE sofa_score >= 2 AND NOT EXISTS (
  SELECT 1 FROM score_sofa_labs e
  WHERE e.subject_id = s.subject_id AND e.hadm_id = s.hadm_id AND e.sofa_score >= 2
    AND e.charttime < s.charttime AND e.charttime >= s.charttime - INTERVAL 24 HOUR)
