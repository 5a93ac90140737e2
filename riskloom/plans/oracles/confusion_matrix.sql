WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL)
SELECT target, model, label, (score > 0.5)::INT AS prediction, count(*) AS n FROM s GROUP BY ALL
