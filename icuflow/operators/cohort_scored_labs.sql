SELECT l.*
FROM score_sofa_labs l
WHERE l.subject_id IN (SELECT subject_id FROM sample_cohort WHERE cohort_size = 1000)
