SELECT w.subject_id, w.hadm_id, sum(b.score) AS score
FROM worst_component_scores w
JOIN _baselines b ON b.subject_id = w.subject_id AND b.hadm_id = w.hadm_id
WHERE CASE b.organ WHEN 'renal' THEN w.renal_score WHEN 'liver' THEN w.liver_score
                   WHEN 'coag' THEN w.coag_score ELSE w.resp_score END IS NOT NULL
GROUP BY ALL
