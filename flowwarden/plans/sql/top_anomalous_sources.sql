-- Each day's ten sources with the most anomalies.
WITH sources AS (
    SELECT event_time::DATE AS event_date,
           src_ip,
           count(*) AS events,
           count(*) FILTER (is_anomaly) AS anomalies,
           count(DISTINCT dst_ip) FILTER (is_anomaly) AS victims,
           count(DISTINCT dst_port) FILTER (is_anomaly) AS ports
    FROM flow_events
    WHERE src_ip <> ''
    GROUP BY 1, 2
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY anomalies DESC, src_ip)::INT AS row_no,
       src_ip, events, anomalies, victims, ports
FROM sources
WHERE anomalies > 0
QUALIFY row_no <= 10
