-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT a.airline_name, count(f.flight_key) AS total_flights,
  CAST(COALESCE(sum(f.passenger_count), 0) AS BIGINT) AS recorded_passengers,
  CASE WHEN count(f.delay_minutes) > 0 THEN CAST(CAST(sign(CAST(sum(f.delay_minutes) AS BIGINT)) * ((abs(CAST(sum(f.delay_minutes) AS BIGINT)) * 200 + count(f.delay_minutes)) // (2 * count(f.delay_minutes))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_delay_mins, CAST(CAST((count_if((f.delay_minutes <= 15 AND NOT f.cancelled_flag)) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS on_time_rate_pct
FROM m_fact_flight f JOIN m_dim_airline a ON a.airline_key = f.airline_key
GROUP BY a.airline_name ORDER BY total_flights DESC
