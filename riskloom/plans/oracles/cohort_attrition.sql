WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
p AS (SELECT record_id,
             max(CASE WHEN coalesce(optout_baseline = 1, false) OR coalesce(optout_baseline_3m = 1, false)
                           OR coalesce(optout_baseline_6m = 1, false) THEN 1 ELSE 0 END) AS o,
             max(CASE WHEN coalesce(lower(primary_procedure) IN ('gastroscopy', 'colonoscopy', 'bronchoscopy', 'flexi cystoscopy'), false)
                      THEN 1 ELSE 0 END) AS pr,
             max(CASE WHEN redcap_event_name = 'index_surgery_arm_1' THEN 1 ELSE 0 END) AS i
      FROM cur GROUP BY record_id),
r AS (SELECT CASE WHEN o = 1 THEN 'opt_out' WHEN pr = 1 THEN 'procedure' WHEN i = 0 THEN 'no_index' ELSE 'kept' END AS rule FROM p),
rules AS (SELECT * FROM (VALUES ('opt_out', 1), ('procedure', 2), ('no_index', 3), ('kept', 4)) t(rule, step))
SELECT rules.rule, rules.step, count(r.rule) AS patients, count(r.rule) / (SELECT count(*) FROM p) AS share
FROM rules LEFT JOIN r ON r.rule = rules.rule GROUP BY rules.rule, rules.step
