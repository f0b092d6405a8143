SELECT row_number() OVER (PARTITION BY src_ip ORDER BY event_time DESC, id DESC) AS row_no, *
FROM flow_events
