WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
i AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
m6 AS (SELECT * FROM cur WHERE redcap_event_name = '6months_arm_1'),
pairs AS (SELECT i.record_id, 1 AS j, i.date_of_hospital_admission AS a, m6.readmission_date AS r FROM i JOIN m6 USING (record_id) UNION ALL SELECT i.record_id, 2 AS j, i.date_of_hospital_admission AS a, m6.readmission_date_2 AS r FROM i JOIN m6 USING (record_id) UNION ALL SELECT i.record_id, 3 AS j, i.date_of_hospital_admission AS a, m6.readmission_date_3 AS r FROM i JOIN m6 USING (record_id) UNION ALL SELECT i.record_id, 4 AS j, i.date_of_hospital_admission AS a, m6.readmission_date_4 AS r FROM i JOIN m6 USING (record_id) UNION ALL SELECT i.record_id, 5 AS j, i.date_of_hospital_admission AS a, m6.readmission_date_5 AS r FROM i JOIN m6 USING (record_id)),
parsed AS (SELECT record_id, j, (CASE WHEN regexp_full_match(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(a), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) AS ta, (CASE WHEN regexp_full_match(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') THEN try_strptime(printf('%02d/%02d/%04d %02d:%02d', CAST(regexp_extract(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT), CAST(regexp_extract(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT), (CASE WHEN CAST(regexp_extract(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT) < 69 THEN 2000 ELSE 1900 END + CAST(regexp_extract(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT)), CAST(regexp_extract(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT), CAST(regexp_extract(trim(r), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)), '%d/%m/%Y %H:%M') END) AS tr FROM pairs)
SELECT record_id, CAST(j AS INT) AS j, (epoch(tr) - epoch(ta)) / 60.0 / 1440.0 AS days
FROM parsed WHERE ta IS NOT NULL AND tr IS NOT NULL
