-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT CAST(row_number() OVER (ORDER BY exact DESC, origin_code, destination_code) AS INTEGER) AS rank,
  origin_code, destination_code, flights, avg_delay_mins FROM (
  SELECT r.origin_code, r.destination_code, count(*) AS flights, CASE WHEN count(f.delay_minutes) > 0 THEN CAST(CAST(sign(CAST(sum(f.delay_minutes) AS BIGINT)) * ((abs(CAST(sum(f.delay_minutes) AS BIGINT)) * 200 + count(f.delay_minutes)) // (2 * count(f.delay_minutes))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_delay_mins,
    CAST(sum(f.delay_minutes) AS DOUBLE) / count(*) AS exact
  FROM m_fact_flight f JOIN m_route_codes r ON r.route_key = f.route_key
  GROUP BY r.origin_code, r.destination_code HAVING count(*) >= 30)
ORDER BY rank LIMIT 10
