WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
bad AS (SELECT DISTINCT record_id FROM cur WHERE coalesce(optout_baseline = 1, false) OR coalesce(optout_baseline_3m = 1, false) OR coalesce(optout_baseline_6m = 1, false) OR coalesce(lower(primary_procedure) IN ('gastroscopy', 'colonoscopy', 'bronchoscopy', 'flexi cystoscopy'), false)),
idx AS (SELECT record_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM cur
        WHERE redcap_event_name = 'index_surgery_arm_1' AND record_id NOT IN (SELECT record_id FROM bad)),
lab AS (SELECT DISTINCT * FROM outcome_labels),
j AS (SELECT i.age, coalesce(l.dd_3month, 0) AS d3, coalesce(l.dd_6month, 0) AS d6 FROM idx i LEFT JOIN lab l USING (record_id)),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 0 AND age < 71 THEN '[0,71)'
                     WHEN age >= 71 AND age < 79 THEN '[71,79)' WHEN age >= 79 AND age < 88 THEN '[79,88)'
                     WHEN age >= 88 THEN '[88,∞)' END AS band FROM j)
SELECT band, count(*) AS patients, sum(d3) AS dd3, sum(d6) AS dd6,
       sum(d3) / count(*) AS rate3, sum(d6) / count(*) AS rate6
FROM b WHERE band IS NOT NULL GROUP BY band
