-- One comment-log row per distinct edit.
SELECT DISTINCT seq AS id, ordem_servico, comentario, usuario,
       date_trunc('second', event_ts) AS data_comentario,
       CAST(timezone('UTC', event_ts) AS DATE) AS snapshot_date
FROM annotations
