-- Runs of a source's anomalies without a pause of more than 300 seconds.
WITH marked AS (
    SELECT *,
           coalesce(event_time > lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time, id)
                                 + INTERVAL 300 SECOND, true) AS opens
    FROM flow_events
    WHERE is_anomaly AND src_ip <> ''
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY src_ip ORDER BY event_time, id) AS incident FROM marked
)
SELECT min(id) FILTER (opens) AS first_id,
       src_ip,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS anomalies,
       count(DISTINCT dst_ip) AS victims,
       count(DISTINCT dst_port) AS ports,
       count(DISTINCT sensor_name) AS sensors
FROM numbered
GROUP BY src_ip, incident
