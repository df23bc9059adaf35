-- with: feed csv_load weather oltp_extract oltp_load master_load daily_load
SELECT airline_code, threshold_minutes, count(*) AS flights, count_if(delay_minutes <= threshold_minutes AND NOT cancelled_flag) AS on_time_flights,
  CAST(CAST((count_if(delay_minutes <= threshold_minutes AND NOT cancelled_flag) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS on_time_rate_pct
FROM daily_facts, (VALUES (0), (15), (30), (60)) AS t(threshold_minutes)
GROUP BY airline_code, threshold_minutes
