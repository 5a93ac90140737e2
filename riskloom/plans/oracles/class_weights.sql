WITH l AS (SELECT DISTINCT * FROM outcome_labels),
long AS (SELECT 'dd_3month' AS label, dd_3month AS v FROM l UNION ALL SELECT 'dd_6month' AS label, dd_6month AS v FROM l UNION ALL SELECT 'los_target' AS label, los_target AS v FROM l UNION ALL SELECT 'readmission_180' AS label, readmission_180 AS v FROM l),
c AS (SELECT label, cls AS class, count(v) FILTER (WHERE v = cls) AS n
      FROM long, (VALUES (0), (1)) t(cls) GROUP BY ALL),
t AS (SELECT label, sum(n) AS tot, sum(n) FILTER (WHERE class = 0) AS n0, sum(n) FILTER (WHERE class = 1) AS n1 FROM c GROUP BY ALL)
SELECT c.label, CAST(c.class AS INT) AS class, c.n, CASE WHEN c.n = 0 THEN 1.0 ELSE tot / (2.0 * c.n) END AS weight,
       CASE WHEN n1 = 0 THEN NULL ELSE n0 / n1 END AS ratio
FROM c JOIN t USING (label)
