-- with: weather oltp_extract
SELECT flight_id, origin_code, scheduled_departure, delay_minutes, observed_at, temperature, rainfall, wind_speed, weather_condition
FROM oltp_extract LEFT JOIN api_readings ON airport_code = origin_code AND observed_at <= scheduled_departure
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY observed_at DESC NULLS LAST, requested_at DESC, temperature, rainfall, wind_speed, weather_condition) = 1
