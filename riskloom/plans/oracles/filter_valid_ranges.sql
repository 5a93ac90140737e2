WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1')
SELECT record_id, age, bmi, hb, sodium, creatinine FROM idx
WHERE age BETWEEN 16 AND 105 AND bmi BETWEEN 12 AND 70 AND hb BETWEEN 40 AND 220 AND sodium BETWEEN 110 AND 170
  AND creatinine BETWEEN 20 AND 1500 AND NOT isnan(age) AND NOT isnan(bmi) AND NOT isnan(hb) AND NOT isnan(sodium) AND NOT isnan(creatinine)
