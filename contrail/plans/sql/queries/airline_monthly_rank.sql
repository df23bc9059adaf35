-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT year, month, airline_code, flights, on_time_rate_pct,
  CAST(rank() OVER (PARTITION BY year, month ORDER BY on_time_rate_pct DESC) AS INTEGER) AS rank FROM (
  SELECT a.airline_code, d.year, d.month, count(*) AS flights, CAST(CAST((count_if((f.delay_minutes <= 15 AND NOT f.cancelled_flag)) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS on_time_rate_pct
  FROM m_fact_flight f JOIN m_dim_date d ON d.date_key = f.date_key JOIN m_dim_airline a ON a.airline_key = f.airline_key
  GROUP BY a.airline_code, d.year, d.month HAVING count(*) >= 20)
