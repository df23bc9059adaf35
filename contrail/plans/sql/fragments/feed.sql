-- Landing feed: null tokens resolved (feed_text), then typed (feed_clean).
feed_text AS (
  SELECT source_file, line_no,
    CASE WHEN flight_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE flight_date END AS flight_date,
    CASE WHEN flight_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE flight_number END AS flight_number,
    CASE WHEN airline_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE airline_code END AS airline_code,
    CASE WHEN airline_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE airline_name END AS airline_name,
    CASE WHEN airline_country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE airline_country END AS airline_country,
    CASE WHEN origin_airport IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE origin_airport END AS origin_airport,
    CASE WHEN destination_airport IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE destination_airport END AS destination_airport,
    CASE WHEN departure_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE departure_time END AS departure_time,
    CASE WHEN arrival_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE arrival_time END AS arrival_time,
    CASE WHEN departure_delay_minutes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE departure_delay_minutes END AS departure_delay_minutes,
    CASE WHEN flight_duration_minutes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE flight_duration_minutes END AS flight_duration_minutes,
    CASE WHEN cancelled_flag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE cancelled_flag END AS cancelled_flag,
    CASE WHEN temperature IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE temperature END AS temperature,
    CASE WHEN rainfall IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE rainfall END AS rainfall,
    CASE WHEN wind_speed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN visibility IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE visibility END AS visibility,
    CASE WHEN weather_condition IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE weather_condition END AS weather_condition
  FROM flight_csv
),
feed_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(flight_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(flight_date, '%Y-%m-%d') AS DATE) END AS c_date,
    TRY_CAST(regexp_extract(departure_time, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 1) AS INTEGER) AS dep_h24,
    TRY_CAST(regexp_extract(departure_time, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 2) AS INTEGER) AS dep_m24,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(departure_time, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 3), '') AS INTEGER), 0) AS dep_s24,
    TRY_CAST(regexp_extract(departure_time, '^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$', 1) AS INTEGER) AS dep_h12,
    TRY_CAST(regexp_extract(departure_time, '^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$', 2) AS INTEGER) AS dep_m12,
    upper(regexp_extract(departure_time, '^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$', 3)) AS dep_ampm,
    COALESCE(dep_h24 <= 23 AND dep_m24 <= 59 AND dep_s24 <= 59, false) AS dep_ok24,
    COALESCE(dep_h12 BETWEEN 1 AND 12 AND dep_m12 <= 59, false) AS dep_ok12,
    CASE WHEN departure_time IS NULL THEN 0 WHEN dep_ok24 THEN dep_h24
         WHEN dep_ok12 THEN dep_h12 % 12 + CASE WHEN dep_ampm = 'PM' THEN 12 ELSE 0 END END AS dep_hour,
    CASE WHEN departure_time IS NULL THEN 0 WHEN dep_ok24 THEN dep_m24 WHEN dep_ok12 THEN dep_m12 END AS dep_min,
    CASE WHEN departure_time IS NULL THEN 0 WHEN dep_ok24 THEN dep_s24 WHEN dep_ok12 THEN 0 END AS dep_sec,
    TRY_CAST(regexp_extract(arrival_time, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 1) AS INTEGER) AS arr_h24,
    TRY_CAST(regexp_extract(arrival_time, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 2) AS INTEGER) AS arr_m24,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(arrival_time, '^(\d{1,2}):(\d{2})(?::(\d{2}))?$', 3), '') AS INTEGER), 0) AS arr_s24,
    TRY_CAST(regexp_extract(arrival_time, '^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$', 1) AS INTEGER) AS arr_h12,
    TRY_CAST(regexp_extract(arrival_time, '^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$', 2) AS INTEGER) AS arr_m12,
    upper(regexp_extract(arrival_time, '^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$', 3)) AS arr_ampm,
    COALESCE(arr_h24 <= 23 AND arr_m24 <= 59 AND arr_s24 <= 59, false) AS arr_ok24,
    COALESCE(arr_h12 BETWEEN 1 AND 12 AND arr_m12 <= 59, false) AS arr_ok12,
    CASE WHEN arrival_time IS NULL THEN 0 WHEN arr_ok24 THEN arr_h24
         WHEN arr_ok12 THEN arr_h12 % 12 + CASE WHEN arr_ampm = 'PM' THEN 12 ELSE 0 END END AS arr_hour,
    CASE WHEN arrival_time IS NULL THEN 0 WHEN arr_ok24 THEN arr_m24 WHEN arr_ok12 THEN arr_m12 END AS arr_min,
    CASE WHEN arrival_time IS NULL THEN 0 WHEN arr_ok24 THEN arr_s24 WHEN arr_ok12 THEN 0 END AS arr_sec
  FROM feed_text
),
feed_clean AS (
  SELECT source_file, line_no,
    c_date AS flight_date,
    regexp_replace(flight_number, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g') AS flight_number,
    airline_code, airline_name, airline_country, origin_airport, destination_airport,
    CASE WHEN c_date IS NOT NULL AND dep_hour IS NOT NULL
         THEN CAST(c_date AS TIMESTAMP) + to_hours(dep_hour) + to_minutes(dep_min) + to_seconds(dep_sec) END
      AS departure_time,
    CASE WHEN c_date IS NOT NULL AND arr_hour IS NOT NULL
         THEN CAST(c_date AS TIMESTAMP) + to_hours(arr_hour) + to_minutes(arr_min) + to_seconds(arr_sec) END
      AS arrival_time,
    COALESCE(TRY_CAST(trunc(TRY_CAST(departure_delay_minutes AS DOUBLE)) AS INTEGER), 0) AS delay_minutes,
    COALESCE(TRY_CAST(trunc(TRY_CAST(flight_duration_minutes AS DOUBLE)) AS INTEGER), 0) AS flight_duration_minutes,
    CASE WHEN cancelled_flag IS NULL THEN false
         WHEN lower(trim(cancelled_flag)) IN ('1', 'true', 't', 'yes', 'y') THEN true
         WHEN lower(trim(cancelled_flag)) IN ('0', 'false', 'f', 'no', 'n') THEN false
         WHEN TRY_CAST(trim(cancelled_flag) AS DOUBLE) IS NOT NULL THEN TRY_CAST(trim(cancelled_flag) AS DOUBLE) <> 0
         ELSE true END AS cancelled_flag,
    TRY_CAST(round(TRY_CAST(temperature AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS temperature,
    TRY_CAST(round(TRY_CAST(rainfall AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) AS rainfall,
    TRY_CAST(round(TRY_CAST(wind_speed AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) AS wind_speed,
    TRY_CAST(round(TRY_CAST(visibility AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) AS visibility,
    weather_condition
  FROM feed_parts
)
