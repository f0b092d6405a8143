-- Counts per sensor in five-minute windows of event time.
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       sensor_name,
       count(*) AS events,
       count(*) FILTER (is_anomaly) AS anomalies,
       count(DISTINCT src_ip) FILTER (is_anomaly AND src_ip <> '') AS anomalous_sources,
       count(*) FILTER (created_at > event_time + INTERVAL 120 SECOND) AS late_events
FROM flow_events
GROUP BY 1, 2
