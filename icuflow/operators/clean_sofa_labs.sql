SELECT labevent_id, subject_id, hadm_id, specimen_id, itemid, charttime, storetime, value, valuenum, valueuom,
       ref_range_lower, ref_range_upper, flag, priority, comments, order_provider_id,
       CASE WHEN itemid IN (50912, 52546) THEN 'renal_creatinine'
            WHEN itemid IN (50885, 53089) THEN 'liver_bilirubin'
            WHEN itemid IN (51265, 53189) THEN 'coag_platelets'
            WHEN itemid IN (50821, 52042) THEN 'resp_pao2' END AS sofa_component
FROM labevents
WHERE itemid IN (50912, 52546, 50885, 53089, 51265, 53189, 50821, 52042)
  AND subject_id IS NOT NULL AND hadm_id IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL
