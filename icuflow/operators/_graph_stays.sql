SELECT DISTINCT stay_id, hadm_id, intime, outtime FROM graph_patients_and_stays
