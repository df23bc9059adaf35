SELECT * FROM (
  SELECT f.flight_id, f.status, COALESCE(upper(regexp_replace(f.status, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')) = 'CANCELLED', false) AS status_cancelled,
    EXISTS (SELECT 1 FROM flight_cancellations c WHERE c.flight_id = f.flight_id) AS has_record
  FROM flights f)
WHERE status_cancelled <> has_record
