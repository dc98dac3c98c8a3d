SELECT subject_id, hadm_id, stay_id, intime, outtime, CAST(hour AS INTEGER) AS hour, intime + hour * INTERVAL 1 HOUR AS score_time
FROM (
  SELECT DISTINCT subject_id, hadm_id, stay_id, intime, outtime,
         unnest(range(CAST(floor(epoch_us(outtime) / 3600000000.0 - epoch_us(intime) / 3600000000.0) AS BIGINT) + 2)) AS hour
  FROM clean_icustays
  WHERE intime <= outtime
)
WHERE intime + hour * INTERVAL 1 HOUR <= outtime
