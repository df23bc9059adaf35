-- with: feed
SELECT airport_code,
  CAST(CASE WHEN batch = 1 THEN row_number() OVER (PARTITION BY batch ORDER BY airport_code)
            ELSE (SELECT count(DISTINCT c) FROM (SELECT origin_airport AS c, source_file FROM feed_text
                                                UNION ALL SELECT destination_airport, source_file FROM feed_text)
                  WHERE c IS NOT NULL AND source_file < 'ops_feed_20240101')
                 + row_number() OVER (PARTITION BY batch ORDER BY airport_code) END AS INTEGER) AS airport_key,
  batch
FROM (SELECT airport_code, CAST(min(CASE WHEN source_file < 'ops_feed_20240101' THEN 1 ELSE 2 END) AS INTEGER) AS batch
      FROM (SELECT origin_airport AS airport_code, source_file FROM feed_text
            UNION ALL SELECT destination_airport, source_file FROM feed_text)
      WHERE airport_code IS NOT NULL GROUP BY airport_code)
