-- The actions from the first one created on or after 2025-03-15, in id order.
SELECT id,
       row_number() OVER (ORDER BY id) AS row_no,
       src_ip,
       CASE upper(action_type) WHEN 'BLOCK' THEN 'add' WHEN 'UNBLOCK' THEN 'remove' ELSE 'ignore' END AS command,
       max(id) OVER () AS new_mark
FROM firewall_actions
WHERE id >= (SELECT min(id) FROM firewall_actions WHERE created_at >= TIMESTAMP '2025-03-15')
