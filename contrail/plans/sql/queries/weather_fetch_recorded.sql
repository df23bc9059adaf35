SELECT s.airport_code, requested_at, status, body
FROM weather_stations s LEFT JOIN weather_responses r ON r.airport_code = s.airport_code AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.airport_code ORDER BY requested_at DESC, status, body NULLS FIRST) = 1
