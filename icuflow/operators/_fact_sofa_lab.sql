SELECT sha256(CAST(l.labevent_id AS VARCHAR)) AS fact_sofa_lab_sk, p.patient_sk, a.admission_sk, n.stay_sk,
       c.lab_component_sk, l.labevent_id, l.subject_id, l.hadm_id, l.itemid, l.sofa_component, l.charttime,
       l.valuenum, l.sofa_score, l.valueuom, l.flag
FROM score_sofa_labs l
LEFT JOIN _dim_patient p ON l.subject_id = p.subject_id
LEFT JOIN _dim_admission a ON l.hadm_id = a.hadm_id
LEFT JOIN nearest_stay n ON l.labevent_id = n.labevent_id
LEFT JOIN _dim_lab_component c ON l.itemid = c.itemid AND l.sofa_component = c.sofa_component
