-- with: feed
SELECT source_file, line_no, 'flight_number' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(regexp_replace(flight_number, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')) > 20
UNION ALL SELECT source_file, line_no, 'airline_code' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(airline_code) > 10
UNION ALL SELECT source_file, line_no, 'airline_name' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(airline_name) > 100
UNION ALL SELECT source_file, line_no, 'airline_country' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(airline_country) > 100
UNION ALL SELECT source_file, line_no, 'origin_airport' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(origin_airport) > 10
UNION ALL SELECT source_file, line_no, 'destination_airport' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(destination_airport) > 10
UNION ALL SELECT source_file, line_no, 'weather_condition' AS column_name, 'too_long' AS problem FROM feed_text WHERE length(weather_condition) > 50
UNION ALL SELECT source_file, line_no, 'temperature', 'overflow' FROM feed_text WHERE abs(COALESCE(round(TRY_CAST(temperature AS DECIMAL(38,18)), 2), TRY_CAST(temperature AS DOUBLE))) >= 1000
UNION ALL SELECT source_file, line_no, 'rainfall', 'overflow' FROM feed_text WHERE abs(COALESCE(round(TRY_CAST(rainfall AS DECIMAL(38,18)), 2), TRY_CAST(rainfall AS DOUBLE))) >= 10000
UNION ALL SELECT source_file, line_no, 'wind_speed', 'overflow' FROM feed_text WHERE abs(COALESCE(round(TRY_CAST(wind_speed AS DECIMAL(38,18)), 2), TRY_CAST(wind_speed AS DOUBLE))) >= 10000
UNION ALL SELECT source_file, line_no, 'visibility', 'overflow' FROM feed_text WHERE abs(COALESCE(round(TRY_CAST(visibility AS DECIMAL(38,18)), 2), TRY_CAST(visibility AS DOUBLE))) >= 10000
