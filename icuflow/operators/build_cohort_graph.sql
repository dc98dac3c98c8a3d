SELECT 'Patient' AS element, 'node' AS kind, COUNT(DISTINCT subject_id) AS element_count FROM icu_cohort
UNION ALL SELECT 'ICUStay', 'node', COUNT(DISTINCT stay_id) FROM icu_cohort
UNION ALL SELECT 'InfectionDiagnosis', 'node', COUNT(*) FROM graph_infections
UNION ALL SELECT 'LabEvent', 'node', COUNT(*) FROM graph_lab_events
UNION ALL SELECT 'ADMITTED_TO', 'edge', COUNT(*) FROM (SELECT DISTINCT subject_id, stay_id FROM icu_cohort)
UNION ALL SELECT 'HAS_INFECTION', 'edge', COUNT(*) FROM graph_infections
UNION ALL SELECT 'HAS_LAB_EVENT', 'edge', COUNT(*) FROM graph_lab_events
