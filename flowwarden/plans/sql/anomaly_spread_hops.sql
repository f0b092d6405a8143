-- Hosts that anomalous events reach from an origin, moving forward in time.
WITH RECURSIVE links AS (
    SELECT DISTINCT src_ip, dst_ip, event_time
    FROM flow_events
    WHERE is_anomaly AND src_ip <> dst_ip AND src_ip NOT IN ('', '0.0.0.0') AND dst_ip NOT IN ('', '0.0.0.0')
), paths (ip, hops, reached_at) AS (
    SELECT dst_ip, 1, event_time FROM links WHERE src_ip NOT IN (SELECT dst_ip FROM links)
    UNION
    SELECT dst_ip, hops + 1, event_time FROM paths JOIN links ON src_ip = ip AND event_time > reached_at
)
SELECT ip, min(hops) AS hops, min(reached_at) AS first_reached_at FROM paths GROUP BY ip
