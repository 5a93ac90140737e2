WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
bad AS (SELECT DISTINCT record_id FROM cur WHERE coalesce(optout_baseline = 1, false) OR coalesce(optout_baseline_3m = 1, false) OR coalesce(optout_baseline_6m = 1, false) OR coalesce(lower(primary_procedure) IN ('gastroscopy', 'colonoscopy', 'bronchoscopy', 'flexi cystoscopy'), false)),
el AS (SELECT * FROM cur WHERE record_id NOT IN (SELECT record_id FROM bad)),
i AS (SELECT * FROM el WHERE redcap_event_name = 'index_surgery_arm_1'),
m3 AS (SELECT * FROM el WHERE redcap_event_name = '3months_arm_1'),
m6 AS (SELECT * FROM el WHERE redcap_event_name = '6months_arm_1'),
w AS (
  SELECT i.record_id,
         coalesce((CASE WHEN list_count([i.s1, i.s2, i.s3, i.s4, i.s5, i.s6, i.s7, i.s8, i.s9, i.s10, i.s11, i.s12]) > 0 THEN list_sum([i.s1, i.s2, i.s3, i.s4, i.s5, i.s6, i.s7, i.s8, i.s9, i.s10, i.s11, i.s12]) END) / 60.0 * 100.0, 0.0) AS b,
         (CASE WHEN list_count([m3.s1_90, m3.s2_90, m3.s3_90, m3.s4_90, m3.s5_90, m3.s6_90, m3.s7_90, m3.s8_90, m3.s9_90, m3.s10_90, m3.s11_90, m3.s12_90]) > 0 THEN list_sum([m3.s1_90, m3.s2_90, m3.s3_90, m3.s4_90, m3.s5_90, m3.s6_90, m3.s7_90, m3.s8_90, m3.s9_90, m3.s10_90, m3.s11_90, m3.s12_90]) END) / 60.0 * 100.0 AS r90,
         (CASE WHEN list_count([m6.s1_180, m6.s2_180, m6.s3_180, m6.s4_180, m6.s5_180, m6.s6_180, m6.s7_180, m6.s8_180, m6.s9_180, m6.s10_180, m6.s11_180, m6.s12_180]) > 0 THEN list_sum([m6.s1_180, m6.s2_180, m6.s3_180, m6.s4_180, m6.s5_180, m6.s6_180, m6.s7_180, m6.s8_180, m6.s9_180, m6.s10_180, m6.s11_180, m6.s12_180]) END) / 60.0 * 100.0 AS r180,
         coalesce(i.hospital_los, 0.0) AS los, coalesce(i.days_death_surgery, 0.0) AS dd, i.age,
         CASE WHEN i.icu_admission_date_and_tim IS NOT NULL THEN 1 ELSE 0 END AS icu,
         CASE WHEN coalesce((epoch((CASE WHEN regexp_full_match(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(m6.readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END)) - epoch((CASE WHEN regexp_full_match(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END))) / 60.0 / 1440.0 <= 180, false) OR coalesce((epoch((CASE WHEN regexp_full_match(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(m6.readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END)) - epoch((CASE WHEN regexp_full_match(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END))) / 60.0 / 1440.0 <= 180, false) OR coalesce((epoch((CASE WHEN regexp_full_match(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(m6.readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END)) - epoch((CASE WHEN regexp_full_match(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END))) / 60.0 / 1440.0 <= 180, false) OR coalesce((epoch((CASE WHEN regexp_full_match(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(m6.readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END)) - epoch((CASE WHEN regexp_full_match(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END))) / 60.0 / 1440.0 <= 180, false) OR coalesce((epoch((CASE WHEN regexp_full_match(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(m6.readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END)) - epoch((CASE WHEN regexp_full_match(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(i.date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END))) / 60.0 / 1440.0 <= 180, false) THEN 1 ELSE 0 END AS readm
  FROM i LEFT JOIN m3 USING (record_id) LEFT JOIN m6 USING (record_id)),
f AS (SELECT record_id, b, coalesce(r90, b) AS s90, coalesce(r180, coalesce(r90, b)) AS s180, los, dd,
             coalesce(age, (SELECT avg(age) FROM w)) AS age, icu, readm FROM w)
SELECT record_id, b AS score1, s90 AS score1_90, s180 AS score1_180, los AS hospital_los, dd AS days_death_surgery, age,
       icu AS icu_admission_date_and_tim,
       CASE WHEN (dd >= 1 AND dd <= 90) OR s90 - b >= 5 OR s90 >= 16 THEN 1 ELSE 0 END AS dd_3month,
       CASE WHEN (dd >= 1 AND dd <= 180) OR s180 - b >= 5 OR s180 >= 16 THEN 1 ELSE 0 END AS dd_6month,
       CASE WHEN age >= 88 THEN (los > 7) WHEN age >= 71 THEN (los > 6) ELSE (los > 5) END::INT AS los_target,
       readm AS "180_readmission"
FROM f
