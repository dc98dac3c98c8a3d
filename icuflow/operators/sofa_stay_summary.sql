SELECT c.subject_id, c.hadm_id, c.stay_id, w.renal_score, w.liver_score, w.coag_score, w.resp_score,
       CAST(COALESCE(w.renal_score, 0) + COALESCE(w.liver_score, 0) + COALESCE(w.coag_score, 0)
            + COALESCE(w.resp_score, 0) AS INTEGER) AS total_sofa_score
FROM icu_cohort c
LEFT JOIN worst_component_scores w ON c.subject_id = w.subject_id AND c.hadm_id = w.hadm_id
