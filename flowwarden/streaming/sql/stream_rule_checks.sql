-- For each listing, the addresses that were blocked at its time and have no rule in it.
WITH expected AS (
    SELECT gateway, listed_at, src_ip, max(id) AS action_id
    FROM (SELECT DISTINCT gateway, listed_at FROM firewall_rules)
    JOIN firewall_actions ON created_at <= listed_at
    WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
    GROUP BY gateway, listed_at, src_ip
    HAVING arg_max(upper(action_type), id) = 'BLOCK'
)
SELECT *
FROM expected
ANTI JOIN (SELECT * FROM firewall_rules WHERE chain_name = 'FORWARD' AND jump = 'DROP')
    USING (gateway, listed_at, src_ip)
