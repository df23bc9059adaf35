SELECT c.reason_code, count(*) AS records, count(DISTINCT c.flight_id) AS flights,
  count(DISTINCT CASE WHEN upper(regexp_replace(f.status, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')) = 'CANCELLED' THEN c.flight_id END) AS status_cancelled
FROM flight_cancellations c JOIN flights f ON f.flight_id = c.flight_id GROUP BY c.reason_code
