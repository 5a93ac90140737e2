WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT record_id, "age", "height", "weight", "bmi", "cci_total", "score1", "wcc", "hb", "haematocrit", "platelets", "creatinine", "urea", "sodium", "hospital_los", "days_death_surgery", "s1", "s2", "s3", "s4", "s5", "s6", "s7", "s8", "s9", "s10", "s11", "s12", "s1_90", "s2_90", "s3_90", "s4_90", "s5_90", "s6_90", "s7_90", "s8_90", "s9_90", "s10_90", "s11_90", "s12_90", "score1_90", "s1_180", "s2_180", "s3_180", "s4_180", "s5_180", "s6_180", "s7_180", "s8_180", "s9_180", "s10_180", "s11_180", "s12_180", "score1_180" FROM idx) UNPIVOT INCLUDE NULLS (x0 FOR "column" IN ("age", "height", "weight", "bmi", "cci_total", "score1", "wcc", "hb", "haematocrit", "platelets", "creatinine", "urea", "sodium", "hospital_los", "days_death_surgery", "s1", "s2", "s3", "s4", "s5", "s6", "s7", "s8", "s9", "s10", "s11", "s12", "s1_90", "s2_90", "s3_90", "s4_90", "s5_90", "s6_90", "s7_90", "s8_90", "s9_90", "s10_90", "s11_90", "s12_90", "score1_90", "s1_180", "s2_180", "s3_180", "s4_180", "s5_180", "s6_180", "s7_180", "s8_180", "s9_180", "s10_180", "s11_180", "s12_180", "score1_180"))),
vals AS (SELECT record_id, "column", CASE WHEN isnan(x0) THEN NULL ELSE x0 END AS x FROM long),
med AS (SELECT "column", quantile_cont(x, 0.5) AS m FROM vals GROUP BY "column"),
filled AS (SELECT record_id, "column", coalesce(x, m) AS x FROM vals JOIN med USING ("column")),
st AS (SELECT "column", avg(x) AS mean, stddev_pop(x) AS s FROM filled GROUP BY "column")
SELECT record_id, "column", CASE WHEN x IS NULL THEN NULL WHEN s = 0 THEN 0.0 ELSE (x - mean) / s END AS z
FROM filled JOIN st USING ("column")
