-- with: weather
SELECT * FROM api_readings
