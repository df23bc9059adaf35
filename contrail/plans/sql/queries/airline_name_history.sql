-- with: feed csv_load
, named AS (
  SELECT airline_code, source_file, arg_max(airline_name, line_no) AS airline_name, arg_max({'c': airline_country}, line_no).c AS own
  FROM feed_text WHERE airline_code IS NOT NULL AND airline_name IS NOT NULL GROUP BY ALL),
filled AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY airline_code ORDER BY source_file) AS country FROM named),
versions AS (
  SELECT airline_code, row_number() OVER w AS version, airline_name, country, source_file AS first_file, lead(source_file) OVER w AS next_file
  FROM (SELECT * FROM filled WINDOW w AS (PARTITION BY airline_code ORDER BY source_file)
        QUALIFY row_number() OVER w = 1 OR (airline_name, country) IS DISTINCT FROM (lag(airline_name) OVER w, lag(country) OVER w))
  WINDOW w AS (PARTITION BY airline_code ORDER BY source_file))
SELECT v.*, (SELECT count(*) FROM csv_staged s WHERE reason IS NULL AND s.airline_code = v.airline_code
             AND (version = 1 OR source_file >= first_file) AND (next_file IS NULL OR source_file < next_file)) AS facts
FROM versions v
