-- with: feed csv_load
SELECT l.source_file, l.line_no,
  CASE WHEN l.flight_date IS NOT NULL THEN CAST(strftime(l.flight_date, '%Y%m%d') AS INTEGER) END AS date_key,
  a.airline_key, o.airport_key AS origin_airport_key, d.airport_key AS destination_airport_key, r.route_key, w.weather_key
FROM feed_clean l
LEFT JOIN csv_dim_airline a ON a.airline_code = l.airline_code
LEFT JOIN csv_dim_airport o ON o.airport_code = l.origin_airport
LEFT JOIN csv_dim_airport d ON d.airport_code = l.destination_airport
LEFT JOIN csv_dim_route r ON r.origin_airport_key = o.airport_key AND r.destination_airport_key = d.airport_key
LEFT JOIN csv_dim_weather w ON w.temperature IS NOT DISTINCT FROM l.temperature
  AND w.rainfall IS NOT DISTINCT FROM l.rainfall AND w.wind_speed IS NOT DISTINCT FROM l.wind_speed
  AND w.visibility IS NOT DISTINCT FROM l.visibility AND w.weather_condition IS NOT DISTINCT FROM l.weather_condition
