WITH cur AS (SELECT * FROM registry_export QUALIFY row_number() OVER (PARTITION BY record_id, redcap_event_name ORDER BY exported_at DESC) = 1),
s AS (SELECT record_id, redcap_event_name,
        CASE WHEN list_count([s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11, s12]) > 0
             THEN list_sum([s1, s2, s3, s4, s5, s6, s7, s8, s9, s10, s11, s12]) END AS r0,
        CASE WHEN list_count([s1_90, s2_90, s3_90, s4_90, s5_90, s6_90, s7_90, s8_90, s9_90, s10_90, s11_90, s12_90]) > 0
             THEN list_sum([s1_90, s2_90, s3_90, s4_90, s5_90, s6_90, s7_90, s8_90, s9_90, s10_90, s11_90, s12_90]) END AS r90,
        CASE WHEN list_count([s1_180, s2_180, s3_180, s4_180, s5_180, s6_180, s7_180, s8_180, s9_180, s10_180, s11_180, s12_180]) > 0
             THEN list_sum([s1_180, s2_180, s3_180, s4_180, s5_180, s6_180, s7_180, s8_180, s9_180, s10_180, s11_180, s12_180]) END AS r180
      FROM cur)
SELECT i.record_id, i.r0 AS raw_0, m3.r90 AS raw_90, m6.r180 AS raw_180,
       m3.record_id IS NOT NULL AS has_90, m6.record_id IS NOT NULL AS has_180
FROM (SELECT * FROM s WHERE redcap_event_name = 'index_surgery_arm_1') i
LEFT JOIN (SELECT * FROM s WHERE redcap_event_name = '3months_arm_1') m3 USING (record_id)
LEFT JOIN (SELECT * FROM s WHERE redcap_event_name = '6months_arm_1') m6 USING (record_id)
