-- Stored forecast replies parsed into readings (status 200, valid JSON with an object "current").
api_replies AS (
  SELECT airport_code, requested_at, body FROM weather_responses
  WHERE status = 200 AND try(json_type(body, '$.current')) = 'OBJECT'
),
api_readings AS (
  SELECT airport_code, requested_at,
    TRY_CAST(round_even(COALESCE(TRY_CAST(try(json_extract_string(body, '$.current.temperature_2m')) AS DECIMAL(38,18)), 0), 2)
             AS DECIMAL(5,2)) AS temperature,
    TRY_CAST(round_even(COALESCE(TRY_CAST(try(json_extract_string(body, '$.current.precipitation')) AS DECIMAL(38,18)), 0), 2)
             AS DECIMAL(6,2)) AS rainfall,
    TRY_CAST(round_even(COALESCE(TRY_CAST(try(json_extract_string(body, '$.current.wind_speed_10m')) AS DECIMAL(38,18)), 0), 2)
             AS DECIMAL(6,2)) AS wind_speed,
    CAST(10.00 AS DECIMAL(6,2)) AS visibility,
    CASE TRY_CAST(try(json_extract_string(body, '$.current.weather_code')) AS DECIMAL(38,18))
      WHEN 0 THEN 'Clear' WHEN 1 THEN 'Clear' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Cloudy'
      WHEN 45 THEN 'Foggy' WHEN 48 THEN 'Foggy'
      WHEN 51 THEN 'Rain' WHEN 61 THEN 'Rain' WHEN 63 THEN 'Rain' WHEN 80 THEN 'Rain'
      WHEN 95 THEN 'Thunderstorm' ELSE 'Clear' END AS weather_condition,
    CASE WHEN regexp_full_match(try(json_extract_string(body, '$.current.time')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
         THEN CAST(try_strptime(try(json_extract_string(body, '$.current.time')), '%Y-%m-%dT%H:%M') AS TIMESTAMP) END
      AS observed_at
  FROM api_replies
)
