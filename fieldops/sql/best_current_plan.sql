-- Best current plan row per login: ATIVO first, then latest update, then greatest id.
SELECT login, id_planos_usuarios, status_plano_usuario, ultima_atualizacao, cto_latitude,
       cto_longitude, dslam_projeto, hostname, primaria, caixa
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY login
        ORDER BY CASE WHEN status_plano_usuario = 'ATIVO' THEN 0 ELSE 1 END,
                 ultima_atualizacao DESC NULLS LAST, id_planos_usuarios DESC) AS rn
    FROM subscriber_plans WHERE recente = 1
) WHERE rn = 1
