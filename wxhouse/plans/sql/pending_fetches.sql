-- Requests whose parameters no landed response serves.
WITH served AS (
  SELECT DISTINCT r.location_id, r.latitude, r.longitude, r.start_date, r.end_date, r.hourly_variables, r.timezone
  FROM fetch_requests r WHERE r.request_id IN (SELECT request_id FROM archive_responses)
)
SELECT q.request_id, q.location_id, q.start_date, q.end_date FROM fetch_requests q
WHERE NOT EXISTS (
  SELECT 1 FROM served s WHERE s.location_id = q.location_id AND s.latitude = q.latitude
    AND s.longitude = q.longitude AND s.start_date = q.start_date AND s.end_date = q.end_date
    AND s.hourly_variables = q.hourly_variables AND s.timezone = q.timezone
)
