-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT d.full_date, count(*) AS flights, count_if((f.delay_minutes <= 15 AND NOT f.cancelled_flag)) AS on_time_flights, CAST(CAST((count_if((f.delay_minutes <= 15 AND NOT f.cancelled_flag)) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS on_time_rate_pct
FROM m_fact_flight f JOIN m_dim_date d ON d.date_key = f.date_key GROUP BY d.full_date
