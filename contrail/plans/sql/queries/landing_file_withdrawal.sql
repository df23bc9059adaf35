-- with: feed csv_load
, kept AS (
  SELECT row_number() OVER (ORDER BY flight_number NULLS FIRST) AS flight_key, * FROM csv_staged WHERE reason IS NULL),
again AS (
  SELECT c.*, CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key, airline_key, route_key
  FROM (SELECT * FROM feed_clean WHERE NOT starts_with(source_file, 'ops_feed_202301')
        QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY source_file, line_no) = 1) c
  JOIN csv_dim_airline USING (airline_code) JOIN csv_dim_route USING (origin_airport, destination_airport)
  WHERE flight_date IS NOT NULL AND NOT EXISTS (
    FROM kept k WHERE k.flight_number IS NOT DISTINCT FROM c.flight_number AND NOT starts_with(k.source_file, 'ops_feed_202301')))
SELECT flight_number, flight_key, source_file, line_no, date_key, airline_key, route_key, false AS reloaded
FROM kept WHERE NOT starts_with(source_file, 'ops_feed_202301')
UNION ALL
SELECT flight_number, (SELECT count(*) FROM kept) + row_number() OVER (ORDER BY flight_number NULLS FIRST), source_file, line_no, date_key, airline_key, route_key, true
FROM again
