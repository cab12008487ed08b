-- Each order's comments per day, newest first.
WITH log AS (
    SELECT DISTINCT seq AS id, ordem_servico, comentario, usuario,
           date_trunc('second', event_ts) AS data_comentario,
           CAST(timezone('UTC', event_ts) AS DATE) AS snapshot_date
    FROM annotations
)
SELECT snapshot_date, ordem_servico,
       CAST(row_number() OVER (PARTITION BY snapshot_date, ordem_servico
                               ORDER BY data_comentario DESC, id DESC) AS INTEGER) AS position,
       comentario, usuario, data_comentario
FROM log
WHERE ordem_servico IS NOT NULL
