-- Golden network record per login: current values back-filled from the newest historical row.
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
SELECT c.login, c.cto_latitude, c.cto_longitude,
       COALESCE(c.dslam_projeto, h.dslam_projeto) AS dslam_projeto,
       COALESCE(c.hostname, h.hostname) AS hostname,
       COALESCE(c.primaria, h.primaria) AS primaria,
       COALESCE(c.caixa, h.caixa) AS caixa,
       c.status_plano_usuario, c.ultima_atualizacao
FROM c LEFT JOIN h ON h.login = c.login
