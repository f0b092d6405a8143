-- The sources that sent at least 0.5 % of all distinct packets.
WITH senders AS (
    SELECT src_ip, count(DISTINCT packet_id) AS packets FROM packets WHERE src_ip IS NOT NULL GROUP BY src_ip
)
SELECT *, sum(packets) OVER ()::BIGINT AS total_packets
FROM senders
QUALIFY packets * 200 >= total_packets
