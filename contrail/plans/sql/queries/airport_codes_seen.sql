-- with: feed
SELECT airport_code, bool_or(o) AS as_origin, bool_or(d) AS as_destination FROM (
  SELECT origin_airport AS airport_code, true AS o, false AS d FROM feed_text
  UNION ALL SELECT destination_airport, false, true FROM feed_text)
WHERE airport_code IS NOT NULL GROUP BY airport_code
