-- with: feed csv_load
SELECT flight_number, departure_time, arrival_time, arrival_time + INTERVAL 1 DAY AS next_day_arrival
FROM csv_facts WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL AND arrival_time < departure_time
