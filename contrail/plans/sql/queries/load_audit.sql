-- with: feed csv_load
SELECT (SELECT count(*) FROM feed_text) AS rows_extracted, CAST(0 AS BIGINT) AS skipped_existing,
  (SELECT count(*) FROM feed_text) - (SELECT count(*) FROM csv_candidates) AS skipped_duplicate,
  (SELECT count(*) FROM csv_staged WHERE reason IS NOT NULL) AS rejected,
  (SELECT count(*) FROM csv_facts) AS rows_loaded,
  (SELECT count(*) FROM csv_dim_date) + (SELECT count(*) FROM csv_dim_airline) + (SELECT count(*) FROM csv_dim_airport)
  + (SELECT count(*) FROM csv_dim_route) + (SELECT count(*) FROM csv_dim_weather) AS dimension_rows
