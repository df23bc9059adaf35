-- with: feed
SELECT * FROM (
  SELECT source_file, line_no, flight_date,
    CAST(try_strptime(regexp_extract(source_file, 'ops_feed_(\d{8})', 1), '%Y%m%d') AS DATE) AS landing_date,
    CAST(landing_date - flight_date AS INTEGER) AS days_late
  FROM feed_clean WHERE flight_date IS NOT NULL)
WHERE days_late > 1
