WITH counts AS (SELECT * FROM (SELECT count(*) FILTER (WHERE record_id IS NULL) AS record_id,
                                      count(*) FILTER (WHERE dd_3month IS NULL) AS dd_3month,
                                      count(*) FILTER (WHERE dd_6month IS NULL) AS dd_6month,
                                      count(*) FILTER (WHERE los_target IS NULL) AS los_target,
                                      count(*) FILTER (WHERE readmission_180 IS NULL) AS readmission_180
                               FROM outcome_labels)
                UNPIVOT (nulls FOR "column" IN (record_id, dd_3month, dd_6month, los_target, readmission_180)))
SELECT "column", nulls, sum(nulls) OVER () = 0 AS valid FROM counts
