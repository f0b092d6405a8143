-- The three newest anomalies of every blocked address.
WITH blocked AS (
    SELECT src_ip FROM firewall_actions
    WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
    GROUP BY src_ip
    HAVING arg_max(upper(action_type), id) = 'BLOCK'
)
SELECT b.src_ip,
       row_number() OVER (PARTITION BY b.src_ip ORDER BY event_time DESC, id DESC)::INT AS row_no,
       count(id) OVER (PARTITION BY b.src_ip) AS anomalies,
       id AS event_id, event_time, dst_ip, dst_port, mlp_score
FROM blocked b
LEFT JOIN flow_events e ON e.src_ip = b.src_ip AND is_anomaly
QUALIFY row_no <= 3
