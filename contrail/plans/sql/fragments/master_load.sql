-- Feed, then weather replies, then the operational load, on one warehouse (needs feed, csv_load,
-- weather, oltp_extract and oltp_load).
api_tuples AS (
  SELECT DISTINCT temperature, rainfall, wind_speed, visibility, weather_condition FROM api_readings
),
api_new AS (
  SELECT * FROM api_tuples
  EXCEPT SELECT temperature, rainfall, wind_speed, visibility, weather_condition FROM csv_dim_weather
),
m_dim_weather AS (
  SELECT weather_key, temperature, rainfall, wind_speed, visibility, weather_condition, 'csv' AS origin
  FROM csv_dim_weather
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(weather_key), 0) FROM csv_dim_weather)
              + row_number() OVER (ORDER BY temperature, rainfall, wind_speed, visibility, weather_condition) AS INTEGER),
    temperature, rainfall, wind_speed, visibility, weather_condition, 'api'
  FROM api_new
),
m_dim_date AS (
  SELECT * FROM csv_dim_date
  UNION ALL SELECT * FROM oltp_dim_date WHERE date_key NOT IN (SELECT date_key FROM csv_dim_date)
),
m_dim_airline AS (
  SELECT * FROM csv_dim_airline
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(airline_key), 0) FROM csv_dim_airline)
              + row_number() OVER (ORDER BY airline_code) AS INTEGER), airline_code, airline_name, country
  FROM oltp_dim_airline WHERE airline_code NOT IN (SELECT airline_code FROM csv_dim_airline)
),
m_dim_airport AS (
  SELECT * FROM csv_dim_airport
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(airport_key), 0) FROM csv_dim_airport)
              + row_number() OVER (ORDER BY airport_code) AS INTEGER), airport_code, airport_name, city, country
  FROM oltp_dim_airport WHERE airport_code NOT IN (SELECT airport_code FROM csv_dim_airport)
),
m_route_pairs AS (
  SELECT DISTINCT o.airport_key AS origin_airport_key, d.airport_key AS destination_airport_key
  FROM oltp_extract x
  JOIN m_dim_airport o ON o.airport_code = x.origin_code
  JOIN m_dim_airport d ON d.airport_code = x.destination_code
),
m_dim_route AS (
  SELECT route_key, origin_airport_key, destination_airport_key FROM csv_dim_route
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(route_key), 0) FROM csv_dim_route)
              + row_number() OVER (ORDER BY origin_airport_key, destination_airport_key) AS INTEGER),
    origin_airport_key, destination_airport_key
  FROM (SELECT * FROM m_route_pairs
        EXCEPT SELECT origin_airport_key, destination_airport_key FROM csv_dim_route)
),
m_oltp_fresh AS (
  SELECT * FROM oltp_trimmed t
  WHERE NOT EXISTS (SELECT 1 FROM csv_facts f WHERE f.flight_number IS NOT DISTINCT FROM t.flight_number)
),
m_oltp_candidates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_number ORDER BY flight_id) AS rn FROM m_oltp_fresh)
  WHERE rn = 1
),
m_oltp_staged AS (
  SELECT c.*,
    CASE WHEN c.scheduled_departure IS NOT NULL
         THEN CAST(strftime(CAST(c.scheduled_departure AS DATE), '%Y%m%d') AS INTEGER) END AS date_key,
    a.airline_key, r.route_key,
    CASE WHEN c.scheduled_departure IS NULL THEN 'no_date'
         WHEN a.airline_key IS NULL THEN 'no_airline'
         WHEN r.route_key IS NULL THEN 'no_route' END AS reason
  FROM m_oltp_candidates c
  LEFT JOIN m_dim_airline a ON a.airline_code = c.airline_code
  LEFT JOIN m_dim_airport o ON o.airport_code = c.origin_code
  LEFT JOIN m_dim_airport d ON d.airport_code = c.destination_code
  LEFT JOIN m_dim_route r ON r.origin_airport_key = o.airport_key AND r.destination_airport_key = d.airport_key
),
m_fact_flight AS (
  SELECT * FROM csv_facts
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(flight_key), 0) FROM csv_facts)
              + row_number() OVER (ORDER BY flight_number NULLS FIRST) AS BIGINT),
    flight_number, date_key, airline_key, route_key, CAST(NULL AS INTEGER),
    actual_departure, actual_arrival, delay_minutes, calculated_duration, CAST(passenger_count AS INTEGER),
    (flight_status IS NOT DISTINCT FROM 'CANCELLED') OR cancellation_id IS NOT NULL
  FROM m_oltp_staged WHERE reason IS NULL
),
m_route_codes AS (
  SELECT r.route_key, o.airport_code AS origin_code, d.airport_code AS destination_code
  FROM m_dim_route r
  JOIN m_dim_airport o ON o.airport_key = r.origin_airport_key
  JOIN m_dim_airport d ON d.airport_key = r.destination_airport_key
)
