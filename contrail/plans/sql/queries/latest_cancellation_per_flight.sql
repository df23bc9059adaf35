SELECT flight_id, max(cancellation_id) AS cancellation_id, count(*) AS records FROM flight_cancellations GROUP BY flight_id
