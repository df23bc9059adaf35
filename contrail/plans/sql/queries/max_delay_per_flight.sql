SELECT flight_id, max(delay_minutes) AS delay_minutes, count(*) AS reports FROM flight_delays GROUP BY flight_id
