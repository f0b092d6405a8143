-- How the block list changes from 2025-03-15 to the end of the log.
WITH stop AS (
    SELECT min(id) AS first_new FROM firewall_actions WHERE created_at >= TIMESTAMP '2025-03-15'
), acting AS (
    SELECT id, src_ip, upper(action_type) = 'BLOCK' AS is_block,
           coalesce(id >= (SELECT first_new FROM stop), false) AS is_new
    FROM firewall_actions
    WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
), addresses AS (
    SELECT src_ip,
           coalesce(arg_max(is_block, id) FILTER (NOT is_new), false) AS was_blocked,
           arg_max(is_block, id) AS is_blocked,
           bool_or(is_new) AS has_news,
           max(id) AS action_id
    FROM acting
    GROUP BY src_ip
)
SELECT src_ip,
       CASE WHEN NOT was_blocked THEN 'added' WHEN NOT is_blocked THEN 'removed'
            WHEN has_news THEN 'renewed' ELSE 'kept' END AS change_type,
       action_id
FROM addresses
WHERE was_blocked OR is_blocked
