-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT flight_key, flight_number, full_date, airline_code, airline_name, a.country AS airline_country,
  o.airport_code AS origin_code, o.airport_name AS origin_name, o.country AS origin_country,
  d.airport_code AS destination_code, d.airport_name AS destination_name, d.country AS destination_country,
  temperature, rainfall, wind_speed, visibility, weather_condition,
  departure_time, arrival_time, delay_minutes, flight_duration_minutes, passenger_count, cancelled_flag
FROM m_fact_flight JOIN m_dim_date USING (date_key) JOIN m_dim_airline a USING (airline_key) JOIN m_dim_route USING (route_key)
JOIN m_dim_airport o ON o.airport_key = origin_airport_key JOIN m_dim_airport d ON d.airport_key = destination_airport_key
LEFT JOIN m_dim_weather USING (weather_key)
