WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL),
c AS (SELECT target, model,
        sum(CASE WHEN score > 0.5 AND label = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
        sum(CASE WHEN score > 0.5 AND label <> 1 THEN 1 ELSE 0 END)::DOUBLE AS fp,
        sum(CASE WHEN score <= 0.5 AND label = 1 THEN 1 ELSE 0 END)::DOUBLE AS fn,
        sum(CASE WHEN score <= 0.5 AND label <> 1 THEN 1 ELSE 0 END)::DOUBLE AS tn
      FROM s GROUP BY target, model),
m AS (SELECT target, model, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
