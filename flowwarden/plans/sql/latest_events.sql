-- The 100 newest events.
SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::INT AS row_no, *
FROM flow_events
QUALIFY row_no <= 100
