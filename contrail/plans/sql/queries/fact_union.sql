-- with: feed csv_load oltp_extract oltp_load
SELECT flight_number, 'csv' AS source, source_file, line_no, CAST(NULL AS BIGINT) AS flight_id FROM csv_candidates
UNION ALL
SELECT flight_number, 'oltp', NULL, NULL, flight_id FROM oltp_candidates o
WHERE NOT EXISTS (SELECT 1 FROM csv_candidates c WHERE c.flight_number IS NOT DISTINCT FROM o.flight_number)
