SELECT * FROM sepsis_candidates
