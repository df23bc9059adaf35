-- with: feed
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS BIGINT) AS feed_pos, * FROM feed_text
