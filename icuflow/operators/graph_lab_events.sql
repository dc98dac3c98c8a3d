SELECT n.stay_id, date_trunc('second', f.charttime) AS charttime, f.sofa_score
FROM _fact_sofa_lab f
JOIN nearest_stay n ON n.labevent_id = f.labevent_id
WHERE n.stay_id IN (SELECT stay_id FROM _graph_stays)
