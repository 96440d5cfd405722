-- uses: live_parse_messages
-- Live messages from sites with a fault report covering their hour.
SELECT m.msg_id, m.geohash, m.date_time, f.report_id, upper(trim(f.fault_code)) AS fault_code
FROM live_parse_messages m
JOIN fault_reports f ON f.geohash = m.geohash AND f.fault_from <= m.date_time
     AND (f.fault_to IS NULL OR f.fault_to > m.date_time)
WHERE m.geohash IS NOT NULL AND m.date_time IS NOT NULL
  AND (f.fault_to IS NULL OR f.fault_to > f.fault_from)
