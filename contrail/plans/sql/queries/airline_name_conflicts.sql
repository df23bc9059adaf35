-- with: feed csv_load
SELECT n.airline_code, n.names, a.airline_name AS kept_name
FROM (SELECT airline_code, count(DISTINCT airline_name) AS names FROM feed_text
      WHERE airline_code IS NOT NULL AND airline_name IS NOT NULL GROUP BY airline_code HAVING count(DISTINCT airline_name) >= 2) n
JOIN csv_dim_airline a USING (airline_code)
