-- with: feed
SELECT 'flight_csv' AS table_name, 1 AS position, 'source_file' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE source_file IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 2 AS position, 'line_no' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE line_no IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 3 AS position, 'flight_date' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE flight_date IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 4 AS position, 'flight_number' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE flight_number IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 5 AS position, 'airline_code' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE airline_code IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 6 AS position, 'airline_name' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE airline_name IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 7 AS position, 'airline_country' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE airline_country IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 8 AS position, 'origin_airport' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE origin_airport IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 9 AS position, 'destination_airport' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE destination_airport IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 10 AS position, 'departure_time' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE departure_time IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 11 AS position, 'arrival_time' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE arrival_time IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 12 AS position, 'departure_delay_minutes' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE departure_delay_minutes IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 13 AS position, 'flight_duration_minutes' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE flight_duration_minutes IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 14 AS position, 'cancelled_flag' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE cancelled_flag IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 15 AS position, 'temperature' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE temperature IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 16 AS position, 'rainfall' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE rainfall IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 17 AS position, 'wind_speed' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE wind_speed IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 18 AS position, 'visibility' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE visibility IS NULL) AS null_count
UNION ALL SELECT 'flight_csv' AS table_name, 19 AS position, 'weather_condition' AS column_name, (SELECT count(*) FROM feed_text) AS row_count, (SELECT count(*) FROM feed_text WHERE weather_condition IS NULL) AS null_count
UNION ALL SELECT 'airlines' AS table_name, 1 AS position, 'airline_id' AS column_name, (SELECT count(*) FROM airlines) AS row_count, (SELECT count(*) FROM airlines WHERE airline_id IS NULL) AS null_count
UNION ALL SELECT 'airlines' AS table_name, 2 AS position, 'airline_code' AS column_name, (SELECT count(*) FROM airlines) AS row_count, (SELECT count(*) FROM airlines WHERE airline_code IS NULL) AS null_count
UNION ALL SELECT 'airlines' AS table_name, 3 AS position, 'airline_name' AS column_name, (SELECT count(*) FROM airlines) AS row_count, (SELECT count(*) FROM airlines WHERE airline_name IS NULL) AS null_count
UNION ALL SELECT 'airlines' AS table_name, 4 AS position, 'country' AS column_name, (SELECT count(*) FROM airlines) AS row_count, (SELECT count(*) FROM airlines WHERE country IS NULL) AS null_count
UNION ALL SELECT 'airports' AS table_name, 1 AS position, 'airport_id' AS column_name, (SELECT count(*) FROM airports) AS row_count, (SELECT count(*) FROM airports WHERE airport_id IS NULL) AS null_count
UNION ALL SELECT 'airports' AS table_name, 2 AS position, 'airport_code' AS column_name, (SELECT count(*) FROM airports) AS row_count, (SELECT count(*) FROM airports WHERE airport_code IS NULL) AS null_count
UNION ALL SELECT 'airports' AS table_name, 3 AS position, 'airport_name' AS column_name, (SELECT count(*) FROM airports) AS row_count, (SELECT count(*) FROM airports WHERE airport_name IS NULL) AS null_count
UNION ALL SELECT 'airports' AS table_name, 4 AS position, 'city' AS column_name, (SELECT count(*) FROM airports) AS row_count, (SELECT count(*) FROM airports WHERE city IS NULL) AS null_count
UNION ALL SELECT 'airports' AS table_name, 5 AS position, 'country' AS column_name, (SELECT count(*) FROM airports) AS row_count, (SELECT count(*) FROM airports WHERE country IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 1 AS position, 'flight_id' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE flight_id IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 2 AS position, 'flight_number' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE flight_number IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 3 AS position, 'airline_id' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE airline_id IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 4 AS position, 'departure_airport_id' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE departure_airport_id IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 5 AS position, 'arrival_airport_id' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE arrival_airport_id IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 6 AS position, 'scheduled_departure' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE scheduled_departure IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 7 AS position, 'actual_departure' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE actual_departure IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 8 AS position, 'actual_arrival' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE actual_arrival IS NULL) AS null_count
UNION ALL SELECT 'flights' AS table_name, 9 AS position, 'status' AS column_name, (SELECT count(*) FROM flights) AS row_count, (SELECT count(*) FROM flights WHERE status IS NULL) AS null_count
UNION ALL SELECT 'flight_delays' AS table_name, 1 AS position, 'flight_id' AS column_name, (SELECT count(*) FROM flight_delays) AS row_count, (SELECT count(*) FROM flight_delays WHERE flight_id IS NULL) AS null_count
UNION ALL SELECT 'flight_delays' AS table_name, 2 AS position, 'delay_minutes' AS column_name, (SELECT count(*) FROM flight_delays) AS row_count, (SELECT count(*) FROM flight_delays WHERE delay_minutes IS NULL) AS null_count
UNION ALL SELECT 'flight_delays' AS table_name, 3 AS position, 'reported_at' AS column_name, (SELECT count(*) FROM flight_delays) AS row_count, (SELECT count(*) FROM flight_delays WHERE reported_at IS NULL) AS null_count
UNION ALL SELECT 'flight_cancellations' AS table_name, 1 AS position, 'cancellation_id' AS column_name, (SELECT count(*) FROM flight_cancellations) AS row_count, (SELECT count(*) FROM flight_cancellations WHERE cancellation_id IS NULL) AS null_count
UNION ALL SELECT 'flight_cancellations' AS table_name, 2 AS position, 'flight_id' AS column_name, (SELECT count(*) FROM flight_cancellations) AS row_count, (SELECT count(*) FROM flight_cancellations WHERE flight_id IS NULL) AS null_count
UNION ALL SELECT 'flight_cancellations' AS table_name, 3 AS position, 'reason_code' AS column_name, (SELECT count(*) FROM flight_cancellations) AS row_count, (SELECT count(*) FROM flight_cancellations WHERE reason_code IS NULL) AS null_count
UNION ALL SELECT 'flight_cancellations' AS table_name, 4 AS position, 'cancelled_at' AS column_name, (SELECT count(*) FROM flight_cancellations) AS row_count, (SELECT count(*) FROM flight_cancellations WHERE cancelled_at IS NULL) AS null_count
UNION ALL SELECT 'bookings' AS table_name, 1 AS position, 'booking_ref' AS column_name, (SELECT count(*) FROM bookings) AS row_count, (SELECT count(*) FROM bookings WHERE booking_ref IS NULL) AS null_count
UNION ALL SELECT 'bookings' AS table_name, 2 AS position, 'flight_id' AS column_name, (SELECT count(*) FROM bookings) AS row_count, (SELECT count(*) FROM bookings WHERE flight_id IS NULL) AS null_count
UNION ALL SELECT 'bookings' AS table_name, 3 AS position, 'booking_status' AS column_name, (SELECT count(*) FROM bookings) AS row_count, (SELECT count(*) FROM bookings WHERE booking_status IS NULL) AS null_count
UNION ALL SELECT 'bookings' AS table_name, 4 AS position, 'cabin_class' AS column_name, (SELECT count(*) FROM bookings) AS row_count, (SELECT count(*) FROM bookings WHERE cabin_class IS NULL) AS null_count
UNION ALL SELECT 'bookings' AS table_name, 5 AS position, 'booked_at' AS column_name, (SELECT count(*) FROM bookings) AS row_count, (SELECT count(*) FROM bookings WHERE booked_at IS NULL) AS null_count
UNION ALL SELECT 'weather_stations' AS table_name, 1 AS position, 'airport_code' AS column_name, (SELECT count(*) FROM weather_stations) AS row_count, (SELECT count(*) FROM weather_stations WHERE airport_code IS NULL) AS null_count
UNION ALL SELECT 'weather_stations' AS table_name, 2 AS position, 'lat' AS column_name, (SELECT count(*) FROM weather_stations) AS row_count, (SELECT count(*) FROM weather_stations WHERE lat IS NULL) AS null_count
UNION ALL SELECT 'weather_stations' AS table_name, 3 AS position, 'lon' AS column_name, (SELECT count(*) FROM weather_stations) AS row_count, (SELECT count(*) FROM weather_stations WHERE lon IS NULL) AS null_count
UNION ALL SELECT 'weather_responses' AS table_name, 1 AS position, 'airport_code' AS column_name, (SELECT count(*) FROM weather_responses) AS row_count, (SELECT count(*) FROM weather_responses WHERE airport_code IS NULL) AS null_count
UNION ALL SELECT 'weather_responses' AS table_name, 2 AS position, 'requested_at' AS column_name, (SELECT count(*) FROM weather_responses) AS row_count, (SELECT count(*) FROM weather_responses WHERE requested_at IS NULL) AS null_count
UNION ALL SELECT 'weather_responses' AS table_name, 3 AS position, 'status' AS column_name, (SELECT count(*) FROM weather_responses) AS row_count, (SELECT count(*) FROM weather_responses WHERE status IS NULL) AS null_count
UNION ALL SELECT 'weather_responses' AS table_name, 4 AS position, 'body' AS column_name, (SELECT count(*) FROM weather_responses) AS row_count, (SELECT count(*) FROM weather_responses WHERE body IS NULL) AS null_count
