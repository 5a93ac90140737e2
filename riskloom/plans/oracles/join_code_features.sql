WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
idx AS (SELECT * FROM cur WHERE redcap_event_name = 'index_surgery_arm_1'),
c AS (SELECT DISTINCT * FROM code_features),
t AS (SELECT record_id, coalesce("Z921", 0.0) + coalesce("I10", 0.0) + coalesce("E119", 0.0) + coalesce("N179", 0.0) + coalesce("J449", 0.0) + coalesce("K219", 0.0) + coalesce("F329", 0.0) + coalesce("G473", 0.0) + coalesce("M199", 0.0) + coalesce("I489", 0.0) + coalesce("E785", 0.0) + coalesce("Z867", 0.0) + coalesce("D649", 0.0) + coalesce("N183", 0.0) + coalesce("I251", 0.0) + coalesce("E039", 0.0) + coalesce("K590", 0.0) + coalesce("R33", 0.0) + coalesce("Z951", 0.0) + coalesce("F17", 0.0) + coalesce("J189", 0.0) + coalesce("E871", 0.0) + coalesce("I500", 0.0) + coalesce("Z794", 0.0) + coalesce("M810", 0.0) + coalesce("K57", 0.0) + coalesce("H269", 0.0) + coalesce("L97", 0.0) + coalesce("Z8546", 0.0) AS code_total FROM c)
SELECT idx.record_id, t.record_id IS NOT NULL AS codes_matched, t.code_total FROM idx LEFT JOIN t USING (record_id)
