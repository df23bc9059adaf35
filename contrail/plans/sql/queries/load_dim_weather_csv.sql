-- with: feed csv_load
SELECT * FROM csv_dim_weather
