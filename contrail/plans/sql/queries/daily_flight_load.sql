-- with: feed csv_load weather oltp_extract oltp_load master_load daily_load
SELECT * FROM daily_facts
