-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT row_number() OVER (ORDER BY flight_number NULLS FIRST) AS flight_key, flight_number, 'csv' AS source, source_file, line_no, CAST(NULL AS BIGINT) AS flight_id
FROM csv_staged WHERE reason IS NULL
UNION ALL
SELECT (SELECT count(*) FROM csv_facts) + row_number() OVER (ORDER BY flight_number NULLS FIRST), flight_number, 'oltp', NULL, NULL, flight_id
FROM m_oltp_staged WHERE reason IS NULL
