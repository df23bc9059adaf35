-- with: feed oltp_extract
SELECT flight_number, flight_date, coalesce(feed_lines, 0) AS feed_lines, coalesce(operational_flights, 0) AS operational_flights,
  CAST(f.delay - o.delay AS BIGINT) AS delay_gap, f.route = o.route AS same_route, f.cancelled = o.cancelled AS same_cancelled
FROM (
  SELECT flight_number, flight_date, count(*) AS feed_lines, arg_min(delay_minutes, (source_file, line_no)) AS delay,
    arg_min({'o': origin_airport, 'd': destination_airport}, (source_file, line_no)) AS route, arg_min(cancelled_flag, (source_file, line_no)) AS cancelled
  FROM feed_clean WHERE flight_number IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL) f
FULL JOIN (
  SELECT flight_number, CAST(scheduled_departure AS DATE) AS flight_date, count(*) AS operational_flights, arg_min(delay_minutes, flight_id) AS delay,
    arg_min({'o': origin_code, 'd': destination_code}, flight_id) AS route,
    arg_min(flight_status IS NOT DISTINCT FROM 'CANCELLED' OR cancellation_id IS NOT NULL, flight_id) AS cancelled
  FROM oltp_trimmed WHERE flight_number IS NOT NULL AND scheduled_departure IS NOT NULL GROUP BY ALL) o
USING (flight_number, flight_date)
