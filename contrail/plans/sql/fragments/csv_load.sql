-- Feed load into an empty warehouse: five dimensions, staged candidates, facts.
csv_dim_date AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
    CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
    monthname(full_date) AS month_name, dayname(full_date) AS day_name
  FROM (SELECT DISTINCT flight_date AS full_date FROM feed_clean WHERE flight_date IS NOT NULL)
),
csv_dim_airline AS (
  SELECT CAST(row_number() OVER (ORDER BY airline_code) AS INTEGER) AS airline_key, airline_code, airline_name, country
  FROM (SELECT airline_code, airline_name, airline_country AS country,
               row_number() OVER (PARTITION BY airline_code ORDER BY source_file, line_no) AS rn
        FROM feed_text WHERE airline_code IS NOT NULL AND airline_name IS NOT NULL)
  WHERE rn = 1
),
csv_dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY airport_code) AS INTEGER) AS airport_key, airport_code,
    airport_code || ' Airport' AS airport_name, airport_code AS city, 'Unknown' AS country
  FROM (SELECT origin_airport AS airport_code FROM feed_text WHERE origin_airport IS NOT NULL
        UNION SELECT destination_airport FROM feed_text WHERE destination_airport IS NOT NULL)
),
csv_dim_route AS (
  SELECT CAST(row_number() OVER (ORDER BY o.airport_key, d.airport_key) AS INTEGER) AS route_key,
    o.airport_key AS origin_airport_key, d.airport_key AS destination_airport_key,
    p.origin_airport, p.destination_airport
  FROM (SELECT DISTINCT origin_airport, destination_airport FROM feed_text
        WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL) p
  JOIN csv_dim_airport o ON o.airport_code = p.origin_airport
  JOIN csv_dim_airport d ON d.airport_code = p.destination_airport
),
csv_dim_weather AS (
  SELECT CAST(row_number() OVER (ORDER BY temperature NULLS FIRST, rainfall NULLS FIRST, wind_speed NULLS FIRST,
                                 visibility NULLS FIRST, weather_condition NULLS FIRST) AS INTEGER) AS weather_key,
    temperature, rainfall, wind_speed, visibility, weather_condition
  FROM (SELECT DISTINCT temperature, rainfall, wind_speed, visibility, weather_condition FROM feed_clean
        WHERE NOT (temperature IS NULL AND rainfall IS NULL AND wind_speed IS NULL AND visibility IS NULL
                   AND weather_condition IS NULL))
),
csv_candidates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_number ORDER BY source_file, line_no) AS rn,
           count(*) OVER (PARTITION BY flight_number) AS lines
    FROM feed_clean)
  WHERE rn = 1
),
csv_staged AS (
  SELECT c.*,
    CASE WHEN c.flight_date IS NOT NULL THEN CAST(strftime(c.flight_date, '%Y%m%d') AS INTEGER) END AS date_key,
    a.airline_key, r.route_key, w.weather_key,
    CASE WHEN c.flight_date IS NULL THEN 'no_date'
         WHEN a.airline_key IS NULL THEN 'no_airline'
         WHEN r.route_key IS NULL THEN 'no_route' END AS reason
  FROM csv_candidates c
  LEFT JOIN csv_dim_airline a ON a.airline_code = c.airline_code
  LEFT JOIN csv_dim_route r ON r.origin_airport = c.origin_airport AND r.destination_airport = c.destination_airport
  LEFT JOIN csv_dim_weather w ON w.temperature IS NOT DISTINCT FROM c.temperature
    AND w.rainfall IS NOT DISTINCT FROM c.rainfall AND w.wind_speed IS NOT DISTINCT FROM c.wind_speed
    AND w.visibility IS NOT DISTINCT FROM c.visibility AND w.weather_condition IS NOT DISTINCT FROM c.weather_condition
),
csv_facts AS (
  SELECT CAST(row_number() OVER (ORDER BY flight_number NULLS FIRST) AS BIGINT) AS flight_key,
    flight_number, date_key, airline_key, route_key, weather_key, departure_time, arrival_time,
    delay_minutes, flight_duration_minutes, CAST(NULL AS INTEGER) AS passenger_count, cancelled_flag
  FROM csv_staged WHERE reason IS NULL
)
