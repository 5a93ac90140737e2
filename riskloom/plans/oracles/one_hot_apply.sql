WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
train AS (SELECT * FROM idx WHERE (('0x' || substr(md5('42:train:' || record_id), 1, 8))::BIGINT + 0.5) / 4294967296.0 < 0.6),
levels AS (SELECT DISTINCT gender AS level FROM train WHERE gender IS NOT NULL)
SELECT idx.record_id, levels.level, CAST(coalesce(idx.gender = levels.level, false) AS INT) AS value
FROM idx CROSS JOIN levels
