-- Bursts of repair orders behind one device, at most an hour apart.
WITH openings AS (
    SELECT hostname, so, final_login, data_abertura_os + CAST(hora_abertura_os AS TIME) AS opened_at
    FROM {worklist_by_day}
    WHERE trim(hostname) <> '' AND trim(final_login) <> ''
),
marked AS (
    SELECT *, opened_at - lag(opened_at) OVER (PARTITION BY hostname ORDER BY opened_at) <= INTERVAL 60 MINUTE AS follows
    FROM openings
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE follows IS NOT TRUE) OVER (PARTITION BY hostname ORDER BY opened_at) AS incident
    FROM marked
)
SELECT hostname, min(opened_at) AS started_at, max(opened_at) AS last_opened_at,
       count(DISTINCT so) AS orders, count(DISTINCT final_login) AS subscribers
FROM numbered
GROUP BY hostname, incident
HAVING count(DISTINCT so) >= 2 AND count(DISTINCT final_login) >= 2
