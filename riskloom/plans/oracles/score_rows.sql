SELECT record_id, target, model,
       CAST(row_number() OVER (PARTITION BY record_id, target, model) AS INT) AS n,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS pred_default,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 0.4 THEN 1 ELSE 0 END AS pred_t
FROM scored_predictions
