-- with: oltp_extract oltp_load
SELECT (SELECT count(*) FROM oltp_extract) AS rows_extracted,
  (SELECT count(*) FROM oltp_trimmed t WHERE EXISTS (SELECT 1 FROM oltp_facts f WHERE f.flight_number IS NOT DISTINCT FROM t.flight_number)) AS skipped_existing,
  (SELECT count(*) FROM oltp_trimmed t WHERE NOT EXISTS (SELECT 1 FROM oltp_facts f WHERE f.flight_number IS NOT DISTINCT FROM t.flight_number))
    - (SELECT count(*) FROM oltp_staged WHERE reason IS NOT NULL) AS skipped_duplicate,
  (SELECT count(*) FROM oltp_staged WHERE reason IS NOT NULL) AS rejected,
  CAST(0 AS BIGINT) AS rows_loaded
