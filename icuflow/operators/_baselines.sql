SELECT a.subject_id, a.hadm_id, l.organ, arg_max(l.score, (l.charttime, l.score)) AS score
FROM (SELECT subject_id, hadm_id, min(admittime) AS admittime FROM clean_admissions GROUP BY ALL) a
JOIN _patient_labs l ON l.subject_id = a.subject_id AND l.charttime < a.admittime - INTERVAL 24 HOUR
GROUP BY ALL
