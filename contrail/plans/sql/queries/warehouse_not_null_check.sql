-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, (SELECT count(*) FROM m_dim_date WHERE date_key IS NULL) AS violations
UNION ALL SELECT 'dim_date' AS table_name, 'full_date' AS column_name, (SELECT count(*) FROM m_dim_date WHERE full_date IS NULL) AS violations
UNION ALL SELECT 'dim_airline' AS table_name, 'airline_key' AS column_name, (SELECT count(*) FROM m_dim_airline WHERE airline_key IS NULL) AS violations
UNION ALL SELECT 'dim_airline' AS table_name, 'airline_code' AS column_name, (SELECT count(*) FROM m_dim_airline WHERE airline_code IS NULL) AS violations
UNION ALL SELECT 'dim_airline' AS table_name, 'airline_name' AS column_name, (SELECT count(*) FROM m_dim_airline WHERE airline_name IS NULL) AS violations
UNION ALL SELECT 'dim_airport' AS table_name, 'airport_key' AS column_name, (SELECT count(*) FROM m_dim_airport WHERE airport_key IS NULL) AS violations
UNION ALL SELECT 'dim_airport' AS table_name, 'airport_code' AS column_name, (SELECT count(*) FROM m_dim_airport WHERE airport_code IS NULL) AS violations
UNION ALL SELECT 'dim_airport' AS table_name, 'airport_name' AS column_name, (SELECT count(*) FROM m_dim_airport WHERE airport_name IS NULL) AS violations
UNION ALL SELECT 'dim_route' AS table_name, 'route_key' AS column_name, (SELECT count(*) FROM m_dim_route WHERE route_key IS NULL) AS violations
UNION ALL SELECT 'dim_route' AS table_name, 'origin_airport_key' AS column_name, (SELECT count(*) FROM m_dim_route WHERE origin_airport_key IS NULL) AS violations
UNION ALL SELECT 'dim_route' AS table_name, 'destination_airport_key' AS column_name, (SELECT count(*) FROM m_dim_route WHERE destination_airport_key IS NULL) AS violations
UNION ALL SELECT 'dim_weather' AS table_name, 'weather_key' AS column_name, (SELECT count(*) FROM m_dim_weather WHERE weather_key IS NULL) AS violations
UNION ALL SELECT 'fact_flight' AS table_name, 'flight_key' AS column_name, (SELECT count(*) FROM m_fact_flight WHERE flight_key IS NULL) AS violations
UNION ALL SELECT 'fact_flight' AS table_name, 'date_key' AS column_name, (SELECT count(*) FROM m_fact_flight WHERE date_key IS NULL) AS violations
UNION ALL SELECT 'fact_flight' AS table_name, 'airline_key' AS column_name, (SELECT count(*) FROM m_fact_flight WHERE airline_key IS NULL) AS violations
UNION ALL SELECT 'fact_flight' AS table_name, 'route_key' AS column_name, (SELECT count(*) FROM m_fact_flight WHERE route_key IS NULL) AS violations
