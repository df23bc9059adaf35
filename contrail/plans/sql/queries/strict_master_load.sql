-- with: feed csv_load weather oltp_extract oltp_load master_load
, bad AS (SELECT (SELECT count(*) FROM csv_staged WHERE reason IS NOT NULL) AS feed),
-- The operational load runs on what the feed left: nothing, if that failed.
operated AS (SELECT reason FROM oltp_staged, bad WHERE feed > 0 UNION ALL SELECT reason FROM m_oltp_staged, bad WHERE feed = 0),
sizes AS (
  SELECT (SELECT count(*) FROM csv_dim_date) + (SELECT count(*) FROM csv_dim_airline) + (SELECT count(*) FROM csv_dim_airport)
      + (SELECT count(*) FROM csv_dim_route) AS feed_rows,
    (SELECT count(*) FROM csv_dim_weather) AS feed_weather,
    (SELECT count(*) FROM oltp_dim_date) + (SELECT count(*) FROM oltp_dim_airline) + (SELECT count(*) FROM oltp_dim_airport)
      + (SELECT count(*) FROM oltp_dim_route) AS operated_rows,
    (SELECT count(*) FROM m_dim_date) + (SELECT count(*) FROM m_dim_airline) + (SELECT count(*) FROM m_dim_airport)
      + (SELECT count(*) FROM m_dim_route) AS all_rows)
SELECT 'csv' AS source, if(feed > 0, 'failed', 'ok') AS status, (SELECT count(*) FROM feed_text) AS rows_extracted, feed AS rejected,
  if(feed > 0, 0, (SELECT count(*) FROM csv_facts)) AS rows_loaded, if(feed > 0, 0, feed_rows + feed_weather) AS dimension_rows FROM bad, sizes
UNION ALL
SELECT 'weather', 'ok', (SELECT count(*) FROM weather_responses), (SELECT count(*) FROM weather_responses) - (SELECT count(*) FROM api_readings), n, n
FROM (SELECT if(feed > 0, (SELECT count(*) FROM api_tuples), (SELECT count(*) FROM api_new)) AS n FROM bad)
UNION ALL
SELECT 'oltp', if(count(reason) > 0, 'failed', 'ok'), (SELECT count(*) FROM oltp_extract), count(reason), if(count(reason) > 0, 0, count(*)),
  if(count(reason) > 0, 0, (SELECT if(feed > 0, operated_rows, all_rows - feed_rows) FROM bad, sizes))
FROM operated
