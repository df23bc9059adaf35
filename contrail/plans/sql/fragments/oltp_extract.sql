-- What delay reports, bookings and cancellations say about each flight, as one list of events.
flight_events AS (
  SELECT flight_id, delay_minutes AS late, NULL AS seat, NULL AS cancelled FROM flight_delays
  UNION ALL BY NAME
  SELECT flight_id, 1 AS seat FROM bookings WHERE lower(booking_status) = 'confirmed'
  UNION ALL BY NAME
  SELECT flight_id, cancellation_id AS cancelled FROM flight_cancellations
),
-- Flights of a known airline between known airports; the events of other flights don't matter.
oltp_extract AS (
  SELECT flight_id, any_value(flight_number) AS flight_number,
    (SELECT airline_code FROM airlines WHERE airline_id = any_value(flights.airline_id)) AS airline_code,
    (SELECT airport_code FROM airports WHERE airport_id = any_value(departure_airport_id)) AS origin_code,
    (SELECT airport_code FROM airports WHERE airport_id = any_value(arrival_airport_id)) AS destination_code,
    any_value(scheduled_departure) AS scheduled_departure, any_value(actual_departure) AS actual_departure,
    any_value(actual_arrival) AS actual_arrival, any_value(status) AS flight_status,
    CAST(coalesce(max(late), any_value(date_sub('minute', scheduled_departure, actual_departure)), 0) AS INTEGER) AS delay_minutes,
    CAST(coalesce(any_value(date_sub('minute', actual_departure, actual_arrival)), 0) AS INTEGER) AS calculated_duration,
    count(seat) AS passenger_count, max(cancelled) AS cancellation_id
  FROM flights LEFT JOIN flight_events USING (flight_id)
  WHERE flights.airline_id IN (FROM airlines SELECT airline_id)
    AND departure_airport_id IN (FROM airports SELECT airport_id) AND arrival_airport_id IN (FROM airports SELECT airport_id)
  GROUP BY flight_id
),
oltp_trimmed AS (
  SELECT * REPLACE (regexp_replace(flight_number, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')
                    AS flight_number)
  FROM oltp_extract
)
