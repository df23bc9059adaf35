-- Operational load into an empty warehouse: dates, airlines, airports, routes, facts.
oltp_dim_date AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
    CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
    monthname(full_date) AS month_name, dayname(full_date) AS day_name
  FROM (SELECT DISTINCT CAST(scheduled_departure AS DATE) AS full_date FROM oltp_extract
        WHERE scheduled_departure IS NOT NULL)
),
oltp_dim_airline AS (
  SELECT CAST(row_number() OVER (ORDER BY airline_code) AS INTEGER) AS airline_key, airline_code, airline_name, country
  FROM (SELECT airline_code, airline_name, country,
               row_number() OVER (PARTITION BY airline_code ORDER BY airline_id) AS rn
        FROM airlines WHERE airline_code IS NOT NULL AND airline_name IS NOT NULL)
  WHERE rn = 1
),
oltp_dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY airport_code) AS INTEGER) AS airport_key, airport_code, airport_name, city, country
  FROM (SELECT airport_code, airport_name, city, country,
               row_number() OVER (PARTITION BY airport_code ORDER BY airport_id) AS rn
        FROM airports WHERE airport_code IS NOT NULL AND airport_name IS NOT NULL)
  WHERE rn = 1
),
oltp_dim_route AS (
  SELECT CAST(row_number() OVER (ORDER BY o.airport_key, d.airport_key) AS INTEGER) AS route_key,
    o.airport_key AS origin_airport_key, d.airport_key AS destination_airport_key,
    p.origin_code AS origin_airport, p.destination_code AS destination_airport
  FROM (SELECT DISTINCT origin_code, destination_code FROM oltp_extract) p
  JOIN oltp_dim_airport o ON o.airport_code = p.origin_code
  JOIN oltp_dim_airport d ON d.airport_code = p.destination_code
),
oltp_candidates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_number ORDER BY flight_id) AS rn FROM oltp_trimmed)
  WHERE rn = 1
),
oltp_staged AS (
  SELECT c.*,
    CASE WHEN c.scheduled_departure IS NOT NULL
         THEN CAST(strftime(CAST(c.scheduled_departure AS DATE), '%Y%m%d') AS INTEGER) END AS date_key,
    a.airline_key, r.route_key,
    CASE WHEN c.scheduled_departure IS NULL THEN 'no_date'
         WHEN a.airline_key IS NULL THEN 'no_airline'
         WHEN r.route_key IS NULL THEN 'no_route' END AS reason
  FROM oltp_candidates c
  LEFT JOIN oltp_dim_airline a ON a.airline_code = c.airline_code
  LEFT JOIN oltp_dim_route r ON r.origin_airport = c.origin_code AND r.destination_airport = c.destination_code
),
oltp_facts AS (
  SELECT CAST(row_number() OVER (ORDER BY flight_number NULLS FIRST) AS BIGINT) AS flight_key,
    flight_number, date_key, airline_key, route_key, CAST(NULL AS INTEGER) AS weather_key,
    actual_departure AS departure_time, actual_arrival AS arrival_time, delay_minutes,
    calculated_duration AS flight_duration_minutes, CAST(passenger_count AS INTEGER) AS passenger_count,
    (flight_status IS NOT DISTINCT FROM 'CANCELLED') OR cancellation_id IS NOT NULL AS cancelled_flag
  FROM oltp_staged WHERE reason IS NULL
)
