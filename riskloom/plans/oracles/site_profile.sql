WITH v AS (SELECT *, count(DISTINCT exported_at) OVER (PARTITION BY record_id, redcap_event_name) AS versions
           FROM registry_export),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1)
SELECT redcap_data_access_group, count(DISTINCT record_id) AS patients,
       count(*) FILTER (WHERE redcap_event_name = 'index_surgery_arm_1') AS "index",
       count(*) FILTER (WHERE redcap_event_name = '3months_arm_1') AS m3,
       count(*) FILTER (WHERE redcap_event_name = '6months_arm_1') AS m6,
       CASE WHEN count(*) FILTER (WHERE redcap_event_name = 'index_surgery_arm_1') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE redcap_event_name = '3months_arm_1') / count(*) FILTER (WHERE redcap_event_name = 'index_surgery_arm_1') END AS followup_3m,
       CASE WHEN count(*) FILTER (WHERE redcap_event_name = 'index_surgery_arm_1') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE redcap_event_name = '6months_arm_1') / count(*) FILTER (WHERE redcap_event_name = 'index_surgery_arm_1') END AS followup_6m,
       count(*) FILTER (WHERE versions > 1) AS revised
FROM cur GROUP BY redcap_data_access_group
