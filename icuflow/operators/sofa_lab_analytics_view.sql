SELECT f.labevent_id, f.subject_id, f.hadm_id, f.itemid, f.sofa_component, f.charttime, f.valuenum, f.sofa_score,
       f.valueuom, f.flag, p.gender, p.anchor_age, a.admission_type, a.admission_location,
       s.stay_id, s.first_careunit, s.intime
FROM _fact_sofa_lab f
LEFT JOIN _dim_patient p ON p.patient_sk = f.patient_sk
LEFT JOIN _dim_admission a ON a.admission_sk = f.admission_sk
LEFT JOIN (SELECT DISTINCT stay_sk, stay_id, first_careunit, intime FROM _dim_stay) s ON s.stay_sk = f.stay_sk
