SELECT s.subject_id, s.hadm_id, s.stay_id, p.gender, p.anchor_age, p.anchor_year, p.anchor_year_group, p.dod,
       a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location, a.discharge_location,
       a.insurance, a.language, a.marital_status, a.race,
       s.first_careunit, s.last_careunit, s.intime, s.outtime, s.los
FROM clean_icustays s
LEFT JOIN clean_admissions a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
LEFT JOIN clean_patients p ON s.subject_id = p.subject_id
