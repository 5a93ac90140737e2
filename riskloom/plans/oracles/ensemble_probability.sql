WITH s AS (SELECT DISTINCT * FROM scored_predictions)
SELECT record_id, target, avg(score) AS score FROM s GROUP BY ALL
