-- Missing, duplicate and stale rules in each gateway's latest listing.
WITH blocked AS (
    SELECT src_ip FROM firewall_actions
    WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
    GROUP BY src_ip
    HAVING arg_max(upper(action_type), id) = 'BLOCK'
), latest AS (
    SELECT * FROM firewall_rules QUALIFY listed_at = max(listed_at) OVER (PARTITION BY gateway)
), mentions AS (
    SELECT gateway, src_ip, true AS is_rule
    FROM latest WHERE chain_name = 'FORWARD' AND jump = 'DROP' AND src_ip IS NOT NULL
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT gateway) FROM latest)), src_ip, false FROM blocked
)
SELECT gateway,
       src_ip,
       CASE WHEN bool_and(is_rule) THEN 'stale' WHEN NOT bool_or(is_rule) THEN 'missing' ELSE 'duplicate' END AS status,
       count(*) FILTER (is_rule) AS rule_count
FROM mentions
GROUP BY gateway, src_ip
HAVING bool_and(is_rule) OR rule_count <> 1
