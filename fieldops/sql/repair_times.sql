-- Waiting times per region and cause; orders without a finish count as waiting for ever.
WITH waits AS (
    SELECT Regional, causa, so,
           min(CASE WHEN data_finalizacao_os >= opened_at THEN epoch_us(data_finalizacao_os) - epoch_us(opened_at) END) AS wait
    FROM (SELECT *, data_abertura_os + CAST(hora_abertura_os AS TIME) AS opened_at FROM {worklist_by_day})
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY Regional, causa ORDER BY wait NULLS LAST) AS place,
           count(*) OVER (PARTITION BY Regional, causa) AS n
    FROM waits
)
SELECT Regional, causa, count(*) AS orders, count(wait) AS finished,
       CAST(count(*) FILTER (WHERE wait <= 86400000000) AS DOUBLE) / count(*) AS on_time,
       max(wait) FILTER (WHERE place = (n + 1) // 2) / CAST(3600000000 AS DOUBLE) AS median_hours
FROM placed
GROUP BY Regional, causa
