WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id, CASE WHEN regexp_full_match(trim(albumin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(albumin) AS DOUBLE) END AS albumin, CASE WHEN regexp_full_match(trim(potassium), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(potassium) AS DOUBLE) END AS potassium, CASE WHEN regexp_full_match(trim(inr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(inr) AS DOUBLE) END AS inr, CASE WHEN regexp_full_match(trim(fibrinogen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(fibrinogen) AS DOUBLE) END AS fibrinogen, CASE WHEN regexp_full_match(trim(asa), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(asa) AS DOUBLE) END AS asa, CASE WHEN regexp_full_match(trim(sas_score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(sas_score) AS DOUBLE) END AS sas_score, CASE WHEN regexp_full_match(trim(days_surgery_discharge), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(days_surgery_discharge) AS DOUBLE) END AS days_surgery_discharge, CASE WHEN regexp_full_match(trim(duration_of_procedure), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(duration_of_procedure) AS DOUBLE) END AS duration_of_procedure, CASE WHEN regexp_full_match(trim(duration_of_time_in_recove), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(duration_of_time_in_recove) AS DOUBLE) END AS duration_of_time_in_recove FROM idx
