-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT 'dim_date' AS table_name, 'date_key' AS key_columns, (SELECT count(*) FROM (SELECT date_key FROM m_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_airline' AS table_name, 'airline_key' AS key_columns, (SELECT count(*) FROM (SELECT airline_key FROM m_dim_airline WHERE airline_key IS NOT NULL GROUP BY airline_key HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_airline' AS table_name, 'airline_code' AS key_columns, (SELECT count(*) FROM (SELECT airline_code FROM m_dim_airline WHERE airline_code IS NOT NULL GROUP BY airline_code HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_airport' AS table_name, 'airport_key' AS key_columns, (SELECT count(*) FROM (SELECT airport_key FROM m_dim_airport WHERE airport_key IS NOT NULL GROUP BY airport_key HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_airport' AS table_name, 'airport_code' AS key_columns, (SELECT count(*) FROM (SELECT airport_code FROM m_dim_airport WHERE airport_code IS NOT NULL GROUP BY airport_code HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_route' AS table_name, 'route_key' AS key_columns, (SELECT count(*) FROM (SELECT route_key FROM m_dim_route WHERE route_key IS NOT NULL GROUP BY route_key HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_route' AS table_name, 'origin_airport_key,destination_airport_key' AS key_columns, (SELECT count(*) FROM (SELECT origin_airport_key, destination_airport_key FROM m_dim_route WHERE origin_airport_key IS NOT NULL AND destination_airport_key IS NOT NULL GROUP BY origin_airport_key, destination_airport_key HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'dim_weather' AS table_name, 'weather_key' AS key_columns, (SELECT count(*) FROM (SELECT weather_key FROM m_dim_weather WHERE weather_key IS NOT NULL GROUP BY weather_key HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'fact_flight' AS table_name, 'flight_key' AS key_columns, (SELECT count(*) FROM (SELECT flight_key FROM m_fact_flight WHERE flight_key IS NOT NULL GROUP BY flight_key HAVING count(*) > 1)) AS repeated_values
