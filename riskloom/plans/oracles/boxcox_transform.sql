WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, creatinine, urea, wcc FROM idx)
         UNPIVOT INCLUDE NULLS (x0 FOR "column" IN (creatinine, urea, wcc))),
vals AS (SELECT record_id, "column", CASE WHEN isnan(x0) THEN NULL ELSE x0 END AS x FROM long),
pos AS (SELECT "column", x FROM vals WHERE x > 0),
grid AS (SELECT round(-2 + 0.01 * i, 2) AS lam FROM range(0, 401) AS g(i)),
tr AS (SELECT "column", lam, ln(x) AS lx, CASE WHEN lam = 0 THEN ln(x) ELSE (pow(x, lam) - 1) / lam END AS y
       FROM pos CROSS JOIN grid),
llf AS (SELECT "column", lam, (lam - 1) * sum(lx) - count(*) / 2.0 * ln(var_pop(y)) AS ll FROM tr GROUP BY "column", lam),
best AS (SELECT "column", lam FROM llf QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY ll DESC, lam) = 1)
SELECT record_id, "column", best.lam AS lambda,
       CASE WHEN x > 0 THEN (CASE WHEN best.lam = 0 THEN ln(x) ELSE (pow(x, best.lam) - 1) / best.lam END) END AS value
FROM vals JOIN best USING ("column")
