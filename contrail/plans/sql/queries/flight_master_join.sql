SELECT f.flight_id, al.airline_code, al.airline_name, o.airport_code AS origin_code, o.airport_name AS origin_name,
  d.airport_code AS destination_code, d.airport_name AS destination_name
FROM flights f JOIN airlines al ON al.airline_id = f.airline_id
JOIN airports o ON o.airport_id = f.departure_airport_id JOIN airports d ON d.airport_id = f.arrival_airport_id
