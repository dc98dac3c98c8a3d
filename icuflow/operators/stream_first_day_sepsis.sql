SELECT * FROM first_day_sepsis
