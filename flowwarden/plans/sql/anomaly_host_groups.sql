-- Connected groups of the hosts that anomalous events link.
WITH RECURSIVE links AS (
    SELECT src_ip, dst_ip
    FROM flow_events
    WHERE is_anomaly AND src_ip <> dst_ip AND src_ip NOT IN ('', '0.0.0.0') AND dst_ip NOT IN ('', '0.0.0.0')
), edges AS (
    SELECT src_ip AS a, dst_ip AS b FROM links UNION SELECT dst_ip, src_ip FROM links
), reached (ip, start_ip) AS (
    SELECT a, a FROM edges
    UNION
    SELECT b, start_ip FROM reached JOIN edges ON a = ip AND b > start_ip
), members AS (
    SELECT ip, min(start_ip) AS group_ip FROM reached GROUP BY ip
), sizes AS (
    SELECT group_ip, count(*) AS group_anomalies FROM links JOIN members ON ip = src_ip GROUP BY group_ip
)
SELECT ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_hosts, group_anomalies
FROM members JOIN sizes USING (group_ip)
