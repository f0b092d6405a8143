-- One block action for each anomalous event that names a source.
SELECT id AS event_id,
       src_ip,
       'BLOCK' AS action_type,
       'iptables' AS target,
       'Auto-block triggered by anomaly verdict' AS description,
       created_at
FROM flow_events
WHERE is_anomaly AND src_ip <> ''
