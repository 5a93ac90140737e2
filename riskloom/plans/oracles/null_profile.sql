WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
long AS (SELECT * FROM (SELECT CAST("age" AS DOUBLE) AS "age", CAST("height" AS DOUBLE) AS "height", CAST("weight" AS DOUBLE) AS "weight", CAST("bmi" AS DOUBLE) AS "bmi", CAST("cci_total" AS DOUBLE) AS "cci_total", CAST("score1" AS DOUBLE) AS "score1", CAST("wcc" AS DOUBLE) AS "wcc", CAST("hb" AS DOUBLE) AS "hb", CAST("haematocrit" AS DOUBLE) AS "haematocrit", CAST("platelets" AS DOUBLE) AS "platelets", CAST("creatinine" AS DOUBLE) AS "creatinine", CAST("urea" AS DOUBLE) AS "urea", CAST("sodium" AS DOUBLE) AS "sodium", CAST("hospital_los" AS DOUBLE) AS "hospital_los", CAST("days_death_surgery" AS DOUBLE) AS "days_death_surgery", CAST("s1" AS DOUBLE) AS "s1", CAST("s2" AS DOUBLE) AS "s2", CAST("s3" AS DOUBLE) AS "s3", CAST("s4" AS DOUBLE) AS "s4", CAST("s5" AS DOUBLE) AS "s5", CAST("s6" AS DOUBLE) AS "s6", CAST("s7" AS DOUBLE) AS "s7", CAST("s8" AS DOUBLE) AS "s8", CAST("s9" AS DOUBLE) AS "s9", CAST("s10" AS DOUBLE) AS "s10", CAST("s11" AS DOUBLE) AS "s11", CAST("s12" AS DOUBLE) AS "s12", CAST("s1_90" AS DOUBLE) AS "s1_90", CAST("s2_90" AS DOUBLE) AS "s2_90", CAST("s3_90" AS DOUBLE) AS "s3_90", CAST("s4_90" AS DOUBLE) AS "s4_90", CAST("s5_90" AS DOUBLE) AS "s5_90", CAST("s6_90" AS DOUBLE) AS "s6_90", CAST("s7_90" AS DOUBLE) AS "s7_90", CAST("s8_90" AS DOUBLE) AS "s8_90", CAST("s9_90" AS DOUBLE) AS "s9_90", CAST("s10_90" AS DOUBLE) AS "s10_90", CAST("s11_90" AS DOUBLE) AS "s11_90", CAST("s12_90" AS DOUBLE) AS "s12_90", CAST("score1_90" AS DOUBLE) AS "score1_90", CAST("s1_180" AS DOUBLE) AS "s1_180", CAST("s2_180" AS DOUBLE) AS "s2_180", CAST("s3_180" AS DOUBLE) AS "s3_180", CAST("s4_180" AS DOUBLE) AS "s4_180", CAST("s5_180" AS DOUBLE) AS "s5_180", CAST("s6_180" AS DOUBLE) AS "s6_180", CAST("s7_180" AS DOUBLE) AS "s7_180", CAST("s8_180" AS DOUBLE) AS "s8_180", CAST("s9_180" AS DOUBLE) AS "s9_180", CAST("s10_180" AS DOUBLE) AS "s10_180", CAST("s11_180" AS DOUBLE) AS "s11_180", CAST("s12_180" AS DOUBLE) AS "s12_180", CAST("score1_180" AS DOUBLE) AS "score1_180" FROM idx) UNPIVOT INCLUDE NULLS (x0 FOR "column" IN ("age", "height", "weight", "bmi", "cci_total", "score1", "wcc", "hb", "haematocrit", "platelets", "creatinine", "urea", "sodium", "hospital_los", "days_death_surgery", "s1", "s2", "s3", "s4", "s5", "s6", "s7", "s8", "s9", "s10", "s11", "s12", "s1_90", "s2_90", "s3_90", "s4_90", "s5_90", "s6_90", "s7_90", "s8_90", "s9_90", "s10_90", "s11_90", "s12_90", "score1_90", "s1_180", "s2_180", "s3_180", "s4_180", "s5_180", "s6_180", "s7_180", "s8_180", "s9_180", "s10_180", "s11_180", "s12_180", "score1_180"))),
vals AS (SELECT "column", CASE WHEN isnan(x0) THEN NULL ELSE x0 END AS x FROM long),
agg AS (SELECT "column", count(*) - count(x) AS missing, count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median
        FROM vals GROUP BY "column")
SELECT "column", missing, round_even(100.0 * missing / n, 2) AS missing_pct, mean, median FROM agg WHERE missing > 0
