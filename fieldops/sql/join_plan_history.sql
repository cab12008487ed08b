-- Best current row of each login beside its newest historical row.
WITH c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY login
            ORDER BY CASE WHEN status_plano_usuario = 'ATIVO' THEN 0 ELSE 1 END,
                     ultima_atualizacao DESC NULLS LAST, id_planos_usuarios DESC) AS rn
        FROM subscriber_plans WHERE recente = 1) WHERE rn = 1
),
h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY login ORDER BY ultima_atualizacao DESC NULLS LAST, id_planos_usuarios DESC) AS rn
        FROM subscriber_plans WHERE recente = 0) WHERE rn = 1
)
SELECT c.login, c.id_planos_usuarios, c.dslam_projeto, c.hostname, c.primaria, c.caixa,
       h.id_planos_usuarios AS hist_id_planos_usuarios, h.dslam_projeto AS hist_dslam_projeto,
       h.hostname AS hist_hostname, h.primaria AS hist_primaria, h.caixa AS hist_caixa
FROM c LEFT JOIN h ON h.login = c.login
