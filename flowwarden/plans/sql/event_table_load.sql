-- What each date of a completely loaded event table holds.
SELECT event_time::DATE AS event_date,
       count(*) AS events,
       count(*) FILTER (is_anomaly) AS anomalies,
       count(*) FILTER (created_at::DATE > event_time::DATE) AS late_events,
       min(id) AS min_id,
       max(id) AS max_id
FROM flow_events
GROUP BY 1
