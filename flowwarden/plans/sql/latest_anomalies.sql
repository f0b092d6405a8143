-- The 2000 newest anomalous events.
SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::INT AS row_no, *
FROM flow_events
WHERE is_anomaly
QUALIFY row_no <= 2000
