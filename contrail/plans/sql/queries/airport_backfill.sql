-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT p.airport_key, p.airport_code, if(found, m.airport_name, p.airport_name) AS airport_name, if(found, m.city, p.city) AS city,
  if(found, m.country, p.country) AS country,
  found AND (m.airport_name, m.city, m.country) IS DISTINCT FROM (p.airport_name, p.city, p.country) AS updated
FROM (SELECT *, airport_name = airport_code || ' Airport' AND city = airport_code AND country = 'Unknown' AS placeholder FROM m_dim_airport) p
LEFT JOIN oltp_dim_airport m USING (airport_code), LATERAL (SELECT coalesce(placeholder, false) AND m.airport_name IS NOT NULL AS found)
