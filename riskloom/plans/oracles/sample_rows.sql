SELECT record_id FROM (SELECT DISTINCT record_id FROM scored_predictions)
ORDER BY (('0x' || substr(md5('42:sample:' || record_id), 1, 8))::BIGINT + 0.5) / 4294967296.0, record_id LIMIT 2000
