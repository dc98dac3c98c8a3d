SELECT l.subject_id, l.hadm_id, e.started_at, max(l.charttime) AS ended_at, count(DISTINCT l.labevent_id) AS alerts,
       max(l.sofa_score) AS worst_score, string_agg(DISTINCT l.sofa_component, ',' ORDER BY l.sofa_component) AS components,
       CAST(EXISTS (SELECT 1 FROM infected_admissions i WHERE i.subject_id = l.subject_id AND i.hadm_id = l.hadm_id) AS INTEGER) AS infection_flag
FROM score_sofa_labs l
ASOF JOIN _episode_starts e ON l.subject_id = e.subject_id AND l.hadm_id = e.hadm_id AND l.charttime >= e.started_at
WHERE l.sofa_score >= 2
GROUP BY l.subject_id, l.hadm_id, e.started_at
