-- with: weather
SELECT CAST(row_number() OVER (ORDER BY temperature, rainfall, wind_speed, visibility, weather_condition) AS INTEGER) AS weather_key, *
FROM (SELECT DISTINCT temperature, rainfall, wind_speed, visibility, weather_condition FROM api_readings)
