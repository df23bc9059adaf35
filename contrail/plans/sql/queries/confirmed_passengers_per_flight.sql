SELECT f.flight_id, COALESCE(c.n, 0) AS passenger_count FROM flights f
LEFT JOIN (SELECT flight_id, count(*) AS n FROM bookings WHERE upper(booking_status) = 'CONFIRMED' GROUP BY flight_id) c
  ON c.flight_id = f.flight_id
