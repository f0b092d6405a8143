-- Every raw label with its cleaned form, class and role.
WITH trimmed AS (
    SELECT label AS raw_label,
           regexp_replace(label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
           count(*) AS flows
    FROM labeled_flows
    GROUP BY label
), cleaned AS (
    SELECT *,
           regexp_replace(regexp_replace(regexp_replace(text,
               'Web Attack.*Brute Force', 'Web Attack - Brute Force', 'gi'),
               'Web Attack.*XSS', 'Web Attack - XSS', 'gi'),
               'Web Attack.*SQL Injection', 'Web Attack - SQL Injection', 'gi') AS label
    FROM trimmed
    WHERE text <> ''
)
SELECT raw_label,
       label,
       (label <> 'BENIGN')::INT AS y,
       CASE WHEN label = 'BENIGN' THEN 'benign'
            WHEN label IN ('DoS slowloris', 'DoS Slowhttptest', 'Bot') THEN 'held_out' ELSE 'known' END AS role,
       flows
FROM cleaned
