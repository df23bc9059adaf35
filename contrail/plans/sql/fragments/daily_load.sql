-- The three loads with a flight told apart by number and date (needs feed, csv_load, weather, oltp_extract, oltp_load and master_load).
daily_feed AS (
  SELECT * FROM feed_clean
  WHERE flight_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_number, flight_date ORDER BY source_file, line_no) = 1
),
daily_feed_facts AS (
  SELECT * FROM daily_feed SEMI JOIN csv_dim_airline USING (airline_code)
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
),
daily_operated AS (
  SELECT *, CAST(scheduled_departure AS DATE) AS flight_date FROM oltp_trimmed t
  WHERE scheduled_departure IS NOT NULL AND NOT EXISTS (
    FROM daily_feed_facts f WHERE f.flight_number IS NOT DISTINCT FROM t.flight_number AND f.flight_date = CAST(t.scheduled_departure AS DATE))
  QUALIFY row_number() OVER (PARTITION BY flight_number, CAST(scheduled_departure AS DATE) ORDER BY flight_id) = 1
),
daily_facts AS (
  SELECT flight_number, flight_date, 'csv' AS source, airline_code, origin_airport AS origin_code, destination_airport AS destination_code,
    departure_time, arrival_time, delay_minutes, flight_duration_minutes, CAST(NULL AS INTEGER) AS passenger_count, cancelled_flag
  FROM daily_feed_facts
  UNION ALL
  SELECT flight_number, flight_date, 'oltp', airline_code, origin_code, destination_code, actual_departure, actual_arrival, delay_minutes,
    calculated_duration, CAST(passenger_count AS INTEGER), flight_status IS NOT DISTINCT FROM 'CANCELLED' OR cancellation_id IS NOT NULL
  FROM daily_operated
  WHERE airline_code IN (SELECT airline_code FROM m_dim_airline) AND origin_code IN (SELECT airport_code FROM m_dim_airport)
    AND destination_code IN (SELECT airport_code FROM m_dim_airport)
)
