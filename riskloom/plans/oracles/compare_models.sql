WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL),
pairs AS (SELECT p.target, p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
          FROM s p JOIN s n ON p.target = n.target AND p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY ALL),
tot AS (SELECT target, model, sum(label) AS P, sum(1 - label) AS N FROM s GROUP BY ALL),
a AS (SELECT tot.target, tot.model, CASE WHEN P > 0 AND N > 0 THEN coalesce(w, 0) / (P * N) END AS auc
      FROM tot LEFT JOIN pairs USING (target, model)),
g AS (SELECT target, model, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY target, model) AS P
      FROM g WINDOW w AS (PARTITION BY target, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT target, model, score, tp / P AS r, tp / (tp + fp) AS p FROM c
        UNION ALL SELECT DISTINCT target, model, NULL, 0.0, 1.0 FROM s),
o AS (SELECT *, lag(r) OVER w AS r0, lag(p) OVER w AS p0 FROM pts
      WINDOW w AS (PARTITION BY target, model ORDER BY r, score DESC NULLS FIRST)),
pr AS (SELECT target, model, sum(coalesce((r - r0) * (p + p0) / 2, 0)) AS pr_auc FROM o GROUP BY ALL)
SELECT a.target, a.model, auc, pr_auc,
       CAST(row_number() OVER (PARTITION BY a.target ORDER BY auc DESC NULLS LAST, a.model) AS INT) AS rank,
       max(auc) OVER (PARTITION BY a.target) - auc AS gap
FROM a JOIN pr USING (target, model)
