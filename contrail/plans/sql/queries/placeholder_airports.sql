-- with: feed csv_load oltp_extract oltp_load
SELECT p.airport_code, p.airport_name AS kept_name, m.airport_name AS master_name, m.city AS master_city,
  m.country AS master_country
FROM csv_dim_airport p JOIN oltp_dim_airport m USING (airport_code)
