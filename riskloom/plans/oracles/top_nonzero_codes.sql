WITH codes AS (SELECT DISTINCT * FROM code_features),
long AS (SELECT * FROM codes UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(* EXCLUDE (record_id))))),
agg AS (SELECT "column", count(*) FILTER (WHERE v IS NULL OR v <> 0) AS nonzero, count(*) AS n FROM long GROUP BY "column")
SELECT CAST(row_number() OVER (ORDER BY nonzero DESC, "column") AS INT) AS rank, "column", nonzero,
       100.0 * nonzero / n AS pct
FROM agg ORDER BY nonzero DESC, "column" LIMIT 10
