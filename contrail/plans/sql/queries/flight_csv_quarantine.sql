-- with: feed csv_load
SELECT source_file, line_no, flight_number, reason FROM csv_staged WHERE reason IS NOT NULL
