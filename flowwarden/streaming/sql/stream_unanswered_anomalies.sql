-- Anomalies whose source was not blocked within 30 seconds of their being stored.
SELECT id AS event_id, src_ip, sensor_name, created_at
FROM flow_events e
WHERE is_anomaly AND src_ip <> '' AND NOT EXISTS (
    SELECT 1
    FROM firewall_actions a
    WHERE a.src_ip = e.src_ip
      AND upper(a.action_type) = 'BLOCK'
      AND a.created_at BETWEEN e.created_at AND e.created_at + INTERVAL 30 SECOND
)
