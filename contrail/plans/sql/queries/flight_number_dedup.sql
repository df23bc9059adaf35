-- with: feed csv_load
SELECT flight_number, source_file, line_no, lines FROM csv_candidates
