SELECT e.subject_id, e.stay_id, p.gender, p.age, s.hadm_id, s.intime, s.outtime
FROM (SELECT DISTINCT subject_id, stay_id FROM icu_cohort) e
JOIN (SELECT subject_id, gender, CAST(anchor_age AS DOUBLE) AS age,
             ROW_NUMBER() OVER (PARTITION BY subject_id
                                ORDER BY gender ASC NULLS FIRST, anchor_age ASC NULLS FIRST) AS rn
      FROM icu_cohort) p ON p.subject_id = e.subject_id AND p.rn = 1
JOIN (SELECT stay_id, hadm_id, date_trunc('second', intime) AS intime, date_trunc('second', outtime) AS outtime,
             ROW_NUMBER() OVER (PARTITION BY stay_id
                                ORDER BY hadm_id ASC NULLS FIRST, date_trunc('second', intime) ASC NULLS FIRST,
                                         date_trunc('second', outtime) ASC NULLS FIRST) AS rn
      FROM icu_cohort) s ON s.stay_id = e.stay_id AND s.rn = 1
