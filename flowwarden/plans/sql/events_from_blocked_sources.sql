-- Events whose source was blocked at their time.
WITH deciding AS (
    SELECT e.id AS event_id, e.src_ip, e.event_time, e.is_anomaly, max(a.id) AS action_id
    FROM flow_events e
    JOIN firewall_actions a ON a.src_ip = e.src_ip AND a.created_at <= e.event_time
    WHERE upper(a.action_type) IN ('BLOCK', 'UNBLOCK')
    GROUP BY ALL
)
SELECT d.*, epoch_us(d.event_time) - epoch_us(a.created_at) AS since_block_us
FROM deciding d
JOIN firewall_actions a ON a.id = d.action_id
WHERE upper(a.action_type) = 'BLOCK'
