SELECT subject_id, hadm_id, icd_code, icd_version, diagnosis_title
FROM (
  -- Full Unicode lower-casing maps the dotted capital I to 'i' plus a combining dot above.
  SELECT *, lower(replace(diagnosis_title, chr(304), 'i' || chr(775))) AS lowered
  FROM clean_diagnoses
)
WHERE lowered LIKE '%sepsis%'
   OR lowered LIKE '%infection%'
   OR lowered LIKE '%pneumonia%'
   OR lowered LIKE '%bacter%'
   OR lowered LIKE '%urosepsis%'
