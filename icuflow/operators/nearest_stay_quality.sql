SELECT
  (SELECT COUNT(DISTINCT labevent_id) FROM score_sofa_labs) AS scored_labs,
  (SELECT COUNT(*) FROM nearest_stay WHERE stay_id IS NULL) AS without_stay,
  (SELECT COUNT(*) FROM (
     SELECT c.labevent_id
     FROM _stay_candidates c
     JOIN (SELECT labevent_id, MIN(distance_minutes) AS best FROM _stay_candidates
           WHERE distance_minutes IS NOT NULL GROUP BY labevent_id) b
       ON c.labevent_id = b.labevent_id AND c.distance_minutes = b.best
     GROUP BY c.labevent_id
     HAVING COUNT(DISTINCT c.stay_id) >= 2)) AS tied,
  (SELECT COUNT(*) FROM (
     SELECT n.labevent_id
     FROM nearest_stay n
     JOIN _dim_stay s ON s.stay_id = n.stay_id AND s.intime IS NOT NULL AND s.outtime IS NOT NULL
     JOIN score_sofa_labs l ON l.labevent_id = n.labevent_id
     GROUP BY n.labevent_id
     HAVING NOT bool_or(l.charttime BETWEEN s.intime AND s.outtime))) AS outside_stay
