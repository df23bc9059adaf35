-- with: feed csv_load weather oltp_extract oltp_load master_load
, airlines_kept AS (SELECT airline_key AS k, min(airline_key) OVER (PARTITION BY lower(airline_code)) AS kept FROM m_dim_airline),
airports_kept AS (SELECT airport_key AS k, min(airport_key) OVER (PARTITION BY lower(airport_code)) AS kept FROM m_dim_airport),
routes_kept AS (
  SELECT route_key AS k, min(route_key) OVER (PARTITION BY o.kept, d.kept) AS kept, o.kept AS o, d.kept AS d
  FROM m_dim_route JOIN airports_kept o ON o.k = origin_airport_key JOIN airports_kept d ON d.k = destination_airport_key),
used AS (SELECT a.kept AS airline, r.kept AS route, o, d FROM m_fact_flight JOIN airlines_kept a ON a.k = airline_key JOIN routes_kept r ON r.k = route_key)
SELECT 'dim_airline' AS table_name, k AS old_key, kept AS kept_key, (SELECT count(*) FROM used WHERE airline = k) AS facts FROM airlines_kept
UNION ALL SELECT 'dim_airport', k, kept, (SELECT count(*) FROM used WHERE o = k OR d = k) FROM airports_kept
UNION ALL SELECT 'dim_route', k, kept, (SELECT count(*) FROM used WHERE route = k) FROM routes_kept
