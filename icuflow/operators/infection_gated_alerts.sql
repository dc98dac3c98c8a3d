SELECT f.labevent_id, f.subject_id, f.sofa_score, a.admission_location, a.admission_type,
       f.sofa_component AS component
FROM _fact_sofa_lab f
LEFT JOIN _dim_admission a ON f.admission_sk = a.admission_sk
WHERE f.sofa_score >= 2
  AND EXISTS (SELECT 1 FROM infected_admissions i WHERE i.subject_id = f.subject_id AND i.hadm_id = f.hadm_id)
ORDER BY f.labevent_id DESC
LIMIT 50
