SELECT subject_id, hadm_id,
       CAST(MAX(CASE WHEN sofa_component = 'renal_creatinine' THEN sofa_score END) AS INTEGER) AS renal_score,
       CAST(MAX(CASE WHEN sofa_component = 'liver_bilirubin' THEN sofa_score END) AS INTEGER) AS liver_score,
       CAST(MAX(CASE WHEN sofa_component = 'coag_platelets' THEN sofa_score END) AS INTEGER) AS coag_score,
       CAST(MAX(CASE WHEN sofa_component = 'resp_pao2' THEN sofa_score END) AS INTEGER) AS resp_score
FROM score_sofa_labs
GROUP BY subject_id, hadm_id
