-- with: feed oltp_extract
SELECT l.source_file, l.line_no, l.flight_number FROM feed_clean l
WHERE NOT EXISTS (SELECT 1 FROM oltp_trimmed t WHERE t.flight_number IS NOT DISTINCT FROM l.flight_number)
