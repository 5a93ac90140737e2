WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL),
g AS (SELECT target, model, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY target, model) AS P, sum(neg) OVER (PARTITION BY target, model) AS N
      FROM g WINDOW w AS (PARTITION BY target, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT target, model, score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c
UNION ALL SELECT DISTINCT target, model, NULL, 1.0, 0.0 FROM s
