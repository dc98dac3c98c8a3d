SELECT subject_id, hadm_id, stay_id, intime, outtime, min(charttime) AS onset_time, CAST(arg_min(score, charttime) AS INTEGER) AS onset_score
FROM _stay_scores
WHERE score >= 2
GROUP BY ALL
