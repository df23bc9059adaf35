-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT r.origin_code, r.destination_code, count(*) AS flights, count_if(f.cancelled_flag) AS cancelled,
  CASE WHEN count(f.delay_minutes) > 0 THEN CAST(CAST(sign(CAST(sum(f.delay_minutes) AS BIGINT)) * ((abs(CAST(sum(f.delay_minutes) AS BIGINT)) * 200 + count(f.delay_minutes)) // (2 * count(f.delay_minutes))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_delay_mins,
  CASE WHEN count(CASE WHEN NOT f.cancelled_flag THEN f.flight_duration_minutes END) > 0 THEN CAST(CAST(sign(CAST(sum(CASE WHEN NOT f.cancelled_flag THEN f.flight_duration_minutes END) AS BIGINT)) * ((abs(CAST(sum(CASE WHEN NOT f.cancelled_flag THEN f.flight_duration_minutes END) AS BIGINT)) * 200 + count(CASE WHEN NOT f.cancelled_flag THEN f.flight_duration_minutes END)) // (2 * count(CASE WHEN NOT f.cancelled_flag THEN f.flight_duration_minutes END))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_duration_mins
FROM m_fact_flight f JOIN m_route_codes r ON r.route_key = f.route_key GROUP BY r.origin_code, r.destination_code
