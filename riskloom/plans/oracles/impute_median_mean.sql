WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
n AS (SELECT record_id, 'wcc' AS "column", CASE WHEN isnan(wcc) THEN NULL ELSE wcc END AS v FROM idx UNION ALL SELECT record_id, 'hb' AS "column", CASE WHEN isnan(hb) THEN NULL ELSE hb END AS v FROM idx UNION ALL SELECT record_id, 'haematocrit' AS "column", CASE WHEN isnan(haematocrit) THEN NULL ELSE haematocrit END AS v FROM idx UNION ALL SELECT record_id, 'platelets' AS "column", CASE WHEN isnan(platelets) THEN NULL ELSE platelets END AS v FROM idx UNION ALL SELECT record_id, 'creatinine' AS "column", CASE WHEN isnan(creatinine) THEN NULL ELSE creatinine END AS v FROM idx UNION ALL SELECT record_id, 'urea' AS "column", CASE WHEN isnan(urea) THEN NULL ELSE urea END AS v FROM idx UNION ALL SELECT record_id, 'sodium' AS "column", CASE WHEN isnan(sodium) THEN NULL ELSE sodium END AS v FROM idx),
st AS (SELECT "column", median(v) AS med, avg(v) AS mean FROM n GROUP BY ALL)
SELECT record_id, "column", coalesce(v, med) AS by_median, coalesce(v, mean) AS by_mean FROM n JOIN st USING ("column")
