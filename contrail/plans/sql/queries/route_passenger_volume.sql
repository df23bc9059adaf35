-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT r.origin_code, r.destination_code, d.year, d.month, count(*) AS flights,
  count(f.passenger_count) AS flights_with_count, CAST(COALESCE(sum(f.passenger_count), 0) AS BIGINT) AS passengers
FROM m_fact_flight f JOIN m_route_codes r ON r.route_key = f.route_key JOIN m_dim_date d ON d.date_key = f.date_key
GROUP BY r.origin_code, r.destination_code, d.year, d.month
