SELECT l.labevent_id, l.charttime, s.stay_id, s.stay_sk, s.intime, s.outtime,
       abs(date_diff('minute', date_trunc('minute', l.charttime), date_trunc('minute', s.intime))) AS distance_minutes
FROM score_sofa_labs l
JOIN _dim_stay s ON l.subject_id = s.subject_id AND l.hadm_id = s.hadm_id
