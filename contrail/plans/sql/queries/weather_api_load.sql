-- with: feed csv_load weather oltp_extract oltp_load master_load
SELECT * FROM m_dim_weather
