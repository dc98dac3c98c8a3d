SELECT labevent_id, subject_id, hadm_id, itemid, sofa_component, charttime, valuenum, valueuom, flag,
       CAST(CASE
         WHEN sofa_component = 'renal_creatinine' THEN
           CASE WHEN valuenum < 1.2 THEN 0 WHEN valuenum < 2.0 THEN 1 WHEN valuenum < 3.5 THEN 2
                WHEN valuenum < 5.0 THEN 3 ELSE 4 END
         WHEN sofa_component = 'liver_bilirubin' THEN
           CASE WHEN valuenum < 1.2 THEN 0 WHEN valuenum < 2.0 THEN 1 WHEN valuenum < 6.0 THEN 2
                WHEN valuenum < 12.0 THEN 3 ELSE 4 END
         WHEN sofa_component = 'coag_platelets' THEN
           CASE WHEN valuenum >= 150 THEN 0 WHEN valuenum >= 100 THEN 1 WHEN valuenum >= 50 THEN 2
                WHEN valuenum >= 20 THEN 3 ELSE 4 END
         WHEN sofa_component = 'resp_pao2' THEN
           CASE WHEN valuenum >= 400 THEN 0 WHEN valuenum >= 300 THEN 1 WHEN valuenum >= 200 THEN 2
                WHEN valuenum >= 100 THEN 3 ELSE 4 END
       END AS INTEGER) AS sofa_score
FROM clean_sofa_labs
WHERE labevent_id IS NOT NULL
