-- The addresses whose last block or unblock is a block.
WITH deciding AS (
    SELECT * FROM firewall_actions
    WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
    QUALIFY id = max(id) OVER (PARTITION BY src_ip)
)
SELECT src_ip,
       row_number() OVER (ORDER BY src_ip) AS row_no,
       id AS action_id,
       created_at AS blocked_at,
       (SELECT max(id) FROM firewall_actions) AS high_water_id
FROM deciding
WHERE upper(action_type) = 'BLOCK'
