-- with: feed csv_load
SELECT (SELECT count(*) FROM feed_text) AS rows_extracted,
  (SELECT count(*) FROM feed_clean l WHERE EXISTS (SELECT 1 FROM csv_facts f WHERE f.flight_number IS NOT DISTINCT FROM l.flight_number)) AS skipped_existing,
  (SELECT sum(lines - 1) FROM csv_staged WHERE reason IS NOT NULL) AS skipped_duplicate,
  (SELECT count(*) FROM csv_staged WHERE reason IS NOT NULL) AS rejected,
  CAST(0 AS BIGINT) AS rows_loaded
