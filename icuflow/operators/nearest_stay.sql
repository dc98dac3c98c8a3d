SELECT ids.labevent_id, r.stay_id, r.stay_sk, r.distance_minutes
FROM (SELECT DISTINCT labevent_id FROM score_sofa_labs) ids
LEFT JOIN (
  SELECT labevent_id, stay_id, stay_sk, CAST(distance_minutes AS BIGINT) AS distance_minutes,
         ROW_NUMBER() OVER (PARTITION BY labevent_id
                            ORDER BY distance_minutes ASC NULLS LAST, stay_id ASC) AS rn
  FROM _stay_candidates
) r ON ids.labevent_id = r.labevent_id AND r.rn = 1
