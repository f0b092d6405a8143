-- How long each source's first anomaly waited for a block.
WITH anomalies AS (
    SELECT src_ip, event_time FROM flow_events WHERE is_anomaly AND src_ip <> ''
), firsts AS (
    SELECT src_ip, min(event_time) AS first_anomaly_at FROM anomalies GROUP BY src_ip
), answered AS (
    SELECT f.*, a.id AS action_id, a.created_at
    FROM firsts f
    LEFT JOIN firewall_actions a
        ON a.src_ip = f.src_ip AND upper(a.action_type) = 'BLOCK' AND a.created_at >= f.first_anomaly_at
    QUALIFY row_number() OVER (PARTITION BY f.src_ip ORDER BY a.created_at, a.id) = 1
)
SELECT src_ip,
       first_anomaly_at,
       action_id,
       epoch_us(created_at) - epoch_us(first_anomaly_at) AS delay_us,
       count(*) FILTER (created_at IS NULL OR event_time <= created_at) AS anomalies_before
FROM answered JOIN anomalies USING (src_ip)
GROUP BY ALL
