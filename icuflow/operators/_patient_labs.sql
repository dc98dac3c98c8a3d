SELECT subject_id, charttime,
       CASE WHEN itemid IN (50912, 52546) THEN 'renal' WHEN itemid IN (50885, 53089) THEN 'liver'
            WHEN itemid IN (51265, 53189) THEN 'coag' ELSE 'resp' END AS organ,
       CASE WHEN itemid IN (50912, 52546) THEN (valuenum >= 1.2)::INT + (valuenum >= 2)::INT + (valuenum >= 3.5)::INT + (valuenum >= 5)::INT
            WHEN itemid IN (50885, 53089) THEN (valuenum >= 1.2)::INT + (valuenum >= 2)::INT + (valuenum >= 6)::INT + (valuenum >= 12)::INT
            WHEN itemid IN (51265, 53189) THEN (valuenum < 150)::INT + (valuenum < 100)::INT + (valuenum < 50)::INT + (valuenum < 20)::INT
            ELSE (valuenum < 400)::INT + (valuenum < 300)::INT + (valuenum < 200)::INT + (valuenum < 100)::INT END AS score
FROM labevents
WHERE itemid IN (50912, 52546, 50885, 53089, 51265, 53189, 50821, 52042)
  AND labevent_id IS NOT NULL AND subject_id IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL
