-- Whether each request has its signing headers and a timestamp within 120 seconds of its arrival.
WITH stamped AS (
    SELECT request_id,
           coalesce(x_timestamp <> '' AND x_nonce <> '' AND x_signature <> '', false) AS has_headers,
           regexp_replace(x_timestamp, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stamp,
           epoch_us(received_at) // 1000000 - try_cast(stamp AS HUGEINT) AS skew
    FROM event_requests
)
SELECT request_id,
       CASE WHEN NOT has_headers THEN 'missing_header'
            WHEN NOT regexp_full_match(stamp, '[+-]?[0-9]+') THEN 'bad_timestamp'
            WHEN abs(skew) <= 120 THEN 'fresh' ELSE 'stale' END AS status,
       CASE WHEN has_headers AND regexp_full_match(stamp, '[+-]?[0-9]{1,18}')
            THEN try_cast(skew AS BIGINT) END AS skew_s
FROM stamped
