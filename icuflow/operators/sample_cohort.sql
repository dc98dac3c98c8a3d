SELECT CAST(s.cohort_size AS INTEGER) AS cohort_size, r.subject_id
FROM (SELECT subject_id, ROW_NUMBER() OVER (ORDER BY subject_id) AS rn
      FROM (SELECT DISTINCT subject_id FROM icu_cohort WHERE subject_id IS NOT NULL)) r
JOIN (VALUES (100), (500), (1000), (5000)) s(cohort_size) ON r.rn <= s.cohort_size
