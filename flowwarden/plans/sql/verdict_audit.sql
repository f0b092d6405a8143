-- Events whose flags or verdict disagree with their scores.
WITH flags AS (
    SELECT *,
           coalesce(NOT isnan(mlp_score) AND mlp_score >= 0.5, false) AS expected_mlp,
           NOT isnan(iso_score) AND iso_score < -0.1 AS expected_iso
    FROM flow_events
), compared AS (
    SELECT id,
           sensor_name,
           expected_mlp OR coalesce(expected_iso, false) AS expected_anomaly,
           mlp_anom IS DISTINCT FROM expected_mlp AS mlp_differs,
           iso_anom IS DISTINCT FROM expected_iso AS iso_differs,
           is_anomaly IS DISTINCT FROM expected_anomaly AS anomaly_differs,
           verdict <> if(expected_anomaly, 'anomaly', 'normal') AS verdict_differs
    FROM flags
)
SELECT * FROM compared WHERE mlp_differs OR iso_differs OR anomaly_differs OR verdict_differs
