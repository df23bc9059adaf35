SELECT 'airlines' AS table_name, count(*) AS row_count FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports UNION ALL SELECT 'flights', count(*) FROM flights
UNION ALL SELECT 'flight_delays', count(*) FROM flight_delays
UNION ALL SELECT 'flight_cancellations', count(*) FROM flight_cancellations
UNION ALL SELECT 'bookings', count(*) FROM bookings
