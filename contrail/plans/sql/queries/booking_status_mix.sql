SELECT booking_status, count(*) AS bookings, count(DISTINCT booking_ref) AS booking_refs,
  count(DISTINCT flight_id) AS flights FROM bookings GROUP BY booking_status
