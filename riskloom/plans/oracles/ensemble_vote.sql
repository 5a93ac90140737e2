WITH s AS (SELECT DISTINCT * FROM scored_predictions WHERE score IS NOT NULL)
SELECT record_id, target, CAST(count(*) AS INT) AS members, CAST(sum((score > 0.5)::INT) AS INT) AS votes,
       (2 * sum((score > 0.5)::INT) > count(*))::INT AS vote FROM s GROUP BY ALL
