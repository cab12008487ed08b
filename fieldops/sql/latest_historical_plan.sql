-- Newest historical plan row per login.
SELECT login, id_planos_usuarios, ultima_atualizacao, cto_latitude, cto_longitude,
       dslam_projeto, hostname, primaria, caixa
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY login ORDER BY ultima_atualizacao DESC NULLS LAST, id_planos_usuarios DESC) AS rn
    FROM subscriber_plans WHERE recente = 0
) WHERE rn = 1
