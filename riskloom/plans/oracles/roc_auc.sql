WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL),
pairs AS (SELECT p.target, p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
          FROM s p JOIN s n ON p.target = n.target AND p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY ALL),
tot AS (SELECT target, model, sum(label) AS P, sum(1 - label) AS N FROM s GROUP BY ALL)
SELECT tot.target, tot.model, CASE WHEN P > 0 AND N > 0 THEN coalesce(w, 0) / (P * N) END AS auc
FROM tot LEFT JOIN pairs USING (target, model)
