WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
a AS (SELECT 'date_of_hospital_admission' AS "column", count(*) FILTER (WHERE date_of_hospital_admission IS NOT NULL AND date_of_hospital_admission <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(date_of_hospital_admission), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur UNION ALL SELECT 'icu_admission_date_and_tim' AS "column", count(*) FILTER (WHERE icu_admission_date_and_tim IS NOT NULL AND icu_admission_date_and_tim <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(icu_admission_date_and_tim), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur UNION ALL SELECT 'readmission_date' AS "column", count(*) FILTER (WHERE readmission_date IS NOT NULL AND readmission_date <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(readmission_date), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur UNION ALL SELECT 'readmission_date_2' AS "column", count(*) FILTER (WHERE readmission_date_2 IS NOT NULL AND readmission_date_2 <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(readmission_date_2), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur UNION ALL SELECT 'readmission_date_3' AS "column", count(*) FILTER (WHERE readmission_date_3 IS NOT NULL AND readmission_date_3 <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(readmission_date_3), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur UNION ALL SELECT 'readmission_date_4' AS "column", count(*) FILTER (WHERE readmission_date_4 IS NOT NULL AND readmission_date_4 <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(readmission_date_4), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur UNION ALL SELECT 'readmission_date_5' AS "column", count(*) FILTER (WHERE readmission_date_5 IS NOT NULL AND readmission_date_5 <> '') AS present, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(readmission_date_5), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) IS NOT NULL) AS parsed FROM cur)
SELECT "column", present, parsed, present - parsed AS failed FROM a
