-- The state of every address after the whole action log.
SELECT src_ip,
       arg_max(upper(action_type), id) = 'BLOCK' AS blocked,
       max(id) AS action_id,
       arg_max(created_at, id) AS updated_at,
       count(*) FILTER (upper(action_type) = 'BLOCK') AS blocks,
       count(*) FILTER (upper(action_type) = 'UNBLOCK') AS unblocks
FROM firewall_actions
WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
GROUP BY src_ip
