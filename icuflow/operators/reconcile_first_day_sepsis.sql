SELECT 'table_only' AS side, * FROM (SELECT * FROM first_day_sepsis EXCEPT ALL SELECT * FROM graph_first_day_sepsis)
UNION ALL
SELECT 'graph_only' AS side, * FROM (SELECT * FROM graph_first_day_sepsis EXCEPT ALL SELECT * FROM first_day_sepsis)
