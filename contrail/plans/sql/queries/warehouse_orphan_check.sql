-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT 'dim_route' AS child_table, 'origin_airport_key' AS child_column, 'dim_airport' AS parent_table,
  (SELECT count(*) FROM m_dim_route c WHERE c.origin_airport_key NOT IN (SELECT airport_key FROM m_dim_airport)) AS orphans
UNION ALL SELECT 'dim_route', 'destination_airport_key', 'dim_airport',
  (SELECT count(*) FROM m_dim_route c WHERE c.destination_airport_key NOT IN (SELECT airport_key FROM m_dim_airport))
UNION ALL SELECT 'fact_flight', 'date_key', 'dim_date',
  (SELECT count(*) FROM m_fact_flight c WHERE c.date_key NOT IN (SELECT date_key FROM m_dim_date))
UNION ALL SELECT 'fact_flight', 'airline_key', 'dim_airline',
  (SELECT count(*) FROM m_fact_flight c WHERE c.airline_key NOT IN (SELECT airline_key FROM m_dim_airline))
UNION ALL SELECT 'fact_flight', 'route_key', 'dim_route',
  (SELECT count(*) FROM m_fact_flight c WHERE c.route_key NOT IN (SELECT route_key FROM m_dim_route))
UNION ALL SELECT 'fact_flight', 'weather_key', 'dim_weather',
  (SELECT count(*) FROM m_fact_flight c WHERE c.weather_key NOT IN (SELECT weather_key FROM m_dim_weather))
