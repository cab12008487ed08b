-- The comment log numbered from newest to oldest.
WITH log AS (
    SELECT DISTINCT seq AS id, ordem_servico, date_trunc('second', event_ts) AS data_comentario
    FROM annotations
)
SELECT row_number() OVER (ORDER BY data_comentario DESC, id DESC) AS position,
       id, data_comentario, ordem_servico
FROM log
