WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL),
g AS (SELECT target, model, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY target, model) AS P, sum(neg) OVER (PARTITION BY target, model) AS N
      FROM g WINDOW w AS (PARTITION BY target, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT target, model, score, tp / P AS r, tp / (tp + fp) AS p FROM c
        UNION ALL SELECT DISTINCT target, model, NULL, 0.0, 1.0 FROM s),
o AS (SELECT *, lag(r) OVER w AS r0, lag(p) OVER w AS p0 FROM pts
      WINDOW w AS (PARTITION BY target, model ORDER BY r, score DESC NULLS FIRST))
SELECT target, model, sum(coalesce((r - r0) * (p + p0) / 2, 0)) AS pr_auc FROM o GROUP BY ALL
