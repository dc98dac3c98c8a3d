SELECT l.itemid, any_value(i.label) AS label, count(*) AS lab_count, count(DISTINCT subject_id) AS patient_count,
       count(*) FILTER (valuenum IS NULL OR isnan(valuenum)) AS without_number, count(*) FILTER (flag = 'abnormal') AS abnormal_count,
       count(DISTINCT valueuom) AS unit_count,
       quantile_disc(valuenum, 0.01) FILTER (NOT isnan(valuenum)) AS low_value,
       quantile_disc(valuenum, 0.5) FILTER (NOT isnan(valuenum)) AS median_value,
       quantile_disc(valuenum, 0.99) FILTER (NOT isnan(valuenum)) AS high_value
FROM labevents l
LEFT JOIN d_labitems i ON i.itemid = l.itemid
GROUP BY l.itemid
