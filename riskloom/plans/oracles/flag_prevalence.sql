WITH l AS (SELECT DISTINCT * FROM outcome_labels)
SELECT 'dd_3month' AS label, count(*) FILTER (WHERE dd_3month = 1) AS positives, count(dd_3month) AS known, count(*) FILTER (WHERE dd_3month = 1) / count(dd_3month) AS rate FROM l
UNION ALL SELECT 'dd_6month', count(*) FILTER (WHERE dd_6month = 1), count(dd_6month), count(*) FILTER (WHERE dd_6month = 1) / count(dd_6month) FROM l
UNION ALL SELECT 'los_target', count(*) FILTER (WHERE los_target = 1), count(los_target), count(*) FILTER (WHERE los_target = 1) / count(los_target) FROM l
UNION ALL SELECT 'readmission_180', count(*) FILTER (WHERE readmission_180 = 1), count(readmission_180), count(*) FILTER (WHERE readmission_180 = 1) / count(readmission_180) FROM l
