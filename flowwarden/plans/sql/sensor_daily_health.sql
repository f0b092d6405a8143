-- Volume, anomaly rate, missing data and delivery delay per sensor and day.
WITH days AS (
    SELECT sensor_name,
           event_time::DATE AS event_date,
           count(*) AS events,
           avg(is_anomaly::INT) AS anomaly_rate,
           count(*) FILTER (mlp_score IS NULL) AS unscored,
           count(*) FILTER (src_ip IN ('', '0.0.0.0') OR dst_ip IN ('', '0.0.0.0')) AS no_address,
           list_sort(list(epoch_us(created_at) - epoch_us(event_time))) AS delays
    FROM flow_events
    GROUP BY 1, 2
)
SELECT * EXCLUDE (delays),
       delays[(events + 1) // 2] AS median_delay_us,
       delays[(95 * events + 99) // 100] AS p95_delay_us
FROM days
