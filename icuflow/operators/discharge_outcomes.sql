SELECT a.subject_id, a.hadm_id, a.dischtime,
       (SELECT max(c.sepsis_candidate_flag) FROM sepsis_candidates c WHERE c.subject_id = a.subject_id AND c.hadm_id = a.hadm_id) AS sepsis_candidate_flag,
       CAST(EXISTS (SELECT 1 FROM clean_admissions n WHERE n.subject_id = a.subject_id AND n.hadm_id <> a.hadm_id
                    AND n.admittime >= a.dischtime AND n.admittime <= a.dischtime + INTERVAL 30 DAY) AS INTEGER) AS readmitted_30d,
       CAST(EXISTS (SELECT 1 FROM clean_patients p WHERE p.subject_id = a.subject_id AND CAST(p.dod AS DATE) >= CAST(a.dischtime AS DATE)
                    AND CAST(p.dod AS DATE) <= CAST(a.dischtime AS DATE) + 365) AS INTEGER) AS died_1y
FROM (SELECT subject_id, hadm_id, max(dischtime) AS dischtime FROM clean_admissions GROUP BY ALL HAVING count(deathtime) = 0) a
WHERE EXISTS (SELECT 1 FROM clean_icustays s WHERE s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id)
