-- Feeder and box codes of each golden network record as integer text.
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
),
golden AS (
    SELECT c.login,
           COALESCE(c.primaria, h.primaria) AS primaria,
           COALESCE(c.caixa, h.caixa) AS caixa
    FROM c LEFT JOIN h ON h.login = c.login
)
SELECT login,
       CAST(CAST(trim(primaria) AS HUGEINT) AS VARCHAR) AS primaria,
       CASE WHEN caixa IS NULL OR isnan(caixa) THEN NULL
            ELSE CAST(CAST(trunc(caixa) AS HUGEINT) AS VARCHAR) END AS caixa
FROM golden
