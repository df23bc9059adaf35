-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT 'csv' AS source, 'ok' AS status, (SELECT count(*) FROM feed_text) AS rows_extracted,
  CAST(0 AS BIGINT) AS skipped_existing,
  (SELECT count(*) FROM feed_text) - (SELECT count(*) FROM csv_candidates) AS skipped_duplicate,
  (SELECT count(*) FROM csv_staged WHERE reason IS NOT NULL) AS rejected, (SELECT count(*) FROM csv_facts) AS rows_loaded
UNION ALL
SELECT 'weather', 'ok', (SELECT count(*) FROM weather_responses),
  (SELECT count(*) FROM api_tuples) - (SELECT count(*) FROM api_new),
  (SELECT count(*) FROM api_readings) - (SELECT count(*) FROM api_tuples),
  (SELECT count(*) FROM weather_responses) - (SELECT count(*) FROM api_readings),
  (SELECT count(*) FROM api_new)
UNION ALL
SELECT 'oltp', 'ok', (SELECT count(*) FROM oltp_extract),
  (SELECT count(*) FROM oltp_extract) - (SELECT count(*) FROM m_oltp_fresh),
  (SELECT count(*) FROM m_oltp_fresh) - (SELECT count(*) FROM m_oltp_candidates),
  (SELECT count(*) FROM m_oltp_staged WHERE reason IS NOT NULL),
  (SELECT count(*) FROM m_oltp_staged WHERE reason IS NULL)
