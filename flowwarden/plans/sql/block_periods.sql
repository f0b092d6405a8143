-- The periods during which each address was blocked.
WITH acting AS (
    SELECT id, src_ip, created_at, upper(action_type) = 'BLOCK' AS is_block
    FROM firewall_actions
    WHERE upper(action_type) IN ('BLOCK', 'UNBLOCK')
), turns AS (
    SELECT *, row_number() OVER by_id AS place, count(*) OVER (PARTITION BY src_ip) AS actions
    FROM acting
    WINDOW by_id AS (PARTITION BY src_ip ORDER BY id)
    QUALIFY is_block <> lag(is_block, 1, false) OVER by_id
)
SELECT id AS start_id,
       src_ip,
       created_at AS started_at,
       lead(id) OVER by_id AS end_id,
       lead(created_at) OVER by_id AS ended_at,
       coalesce(lead(place) OVER by_id, actions + 1) - place AS block_actions
FROM turns
WINDOW by_id AS (PARTITION BY src_ip ORDER BY id)
QUALIFY is_block
