-- with: weather
SELECT weather_code, count(*) AS replies,
  CASE WHEN weather_code IN (2, 3) THEN 'Cloudy' WHEN weather_code IN (45, 48) THEN 'Foggy' WHEN weather_code IN (51, 61, 63, 80) THEN 'Rain'
    WHEN weather_code = 95 THEN 'Thunderstorm' ELSE 'Clear' END AS load_condition,
  CASE WHEN weather_code IN (0, 1) THEN 'Clear' WHEN weather_code IN (2, 3) THEN 'Cloudy' WHEN weather_code IN (45, 48) THEN 'Foggy'
    WHEN weather_code BETWEEN 51 AND 67 OR weather_code BETWEEN 80 AND 82 THEN 'Rain'
    WHEN weather_code BETWEEN 71 AND 77 OR weather_code IN (85, 86) THEN 'Snow'
    WHEN weather_code IN (95, 96, 99) THEN 'Thunderstorm' ELSE 'Unknown' END AS caller_condition
FROM (
  SELECT CASE WHEN json_type(body, '$.current.weather_code') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND CAST(json_extract_string(body, '$.current.weather_code') AS DOUBLE) % 1 = 0
    THEN CAST(CAST(json_extract_string(body, '$.current.weather_code') AS DOUBLE) AS BIGINT) END AS weather_code
  FROM api_replies)
GROUP BY weather_code
