-- Logged comments of 2024-01-15 for the orders of that day's repair worklist.
WITH cur AS (
    SELECT * FROM subscriber_plans WHERE recente = 1
),
pairs AS (
    SELECT o.*, t.id_cliente_contrato, t.adminversion
    FROM service_orders o
    JOIN tickets t ON o.numero_protocolo = t.numero_protocolo
),
v3 AS (
    SELECT p.so, p.numero_protocolo, p.id_cliente_contrato, p.tecnico, p.empresa, p.descricao,
           p.status_os, p.descricao_regiao, p.cidade, c.id_cto, c.cto_latitude, c.cto_longitude,
           p.data_agendamento, CAST(p.data_abertura_os AS DATE) AS data_abertura_os,
           strftime(p.data_abertura_os, '%H:%M:%S.%g') AS hora_abertura_os,
           p.data_finalizacao_os, p.adminversion, c.login
    FROM pairs p
    LEFT JOIN cur c ON c.id_planos_usuarios = p.id_cliente_contrato
    WHERE p.adminversion = 3
),
v1 AS (
    SELECT p.so, p.numero_protocolo, p.id_cliente_contrato, p.tecnico, p.empresa, p.descricao,
           p.status_os, p.descricao_regiao, p.cidade, pp.cto_id AS id_cto,
           pp.latitude_cto AS cto_latitude, pp.longitude_cto AS cto_longitude,
           p.data_agendamento, CAST(p.data_abertura_os AS DATE) AS data_abertura_os,
           strftime(p.data_abertura_os, '%H:%M:%S.%g') AS hora_abertura_os,
           p.data_finalizacao_os, p.adminversion, CAST(NULL AS VARCHAR) AS login
    FROM pairs p
    LEFT JOIN prospect_plans pp ON pp.id_prospeccao_plano = p.id_cliente_contrato
    WHERE p.adminversion = 1
),
base AS (
    SELECT * FROM v3 UNION ALL SELECT * FROM v1
),
resolved AS (
    SELECT b.*, COALESCE(CAST(a.id_adm AS VARCHAR) || '.1@example.com', b.login) AS final_login
    FROM base b
    LEFT JOIN prospect_accounts a
      ON a.id_prospeccao_plano = b.id_cliente_contrato AND b.adminversion = 1
),
ranked_current AS (
    SELECT *, row_number() OVER (
        PARTITION BY login
        ORDER BY CASE WHEN status_plano_usuario = 'ATIVO' THEN 0 ELSE 1 END,
                 ultima_atualizacao DESC NULLS LAST, id_planos_usuarios DESC) AS rn
    FROM cur
),
ranked_history AS (
    SELECT *, row_number() OVER (
        PARTITION BY login
        ORDER BY ultima_atualizacao DESC NULLS LAST, id_planos_usuarios DESC) AS rn
    FROM subscriber_plans WHERE recente = 0
),
golden AS (
    SELECT c.login, c.cto_latitude, c.cto_longitude,
           COALESCE(c.dslam_projeto, h.dslam_projeto) AS dslam_projeto,
           COALESCE(c.hostname, h.hostname) AS hostname,
           COALESCE(c.primaria, h.primaria) AS primaria,
           COALESCE(c.caixa, h.caixa) AS caixa
    FROM ranked_current c
    LEFT JOIN ranked_history h ON h.login = c.login AND h.rn = 1
    WHERE c.rn = 1
),
regions AS (
    SELECT DISTINCT cidade, regional FROM city_regions
),
labelled AS (
    SELECT r.so, r.numero_protocolo,
           CASE WHEN r.adminversion = 3 THEN r.id_cliente_contrato END AS id_planos_usuarios,
           CASE WHEN r.adminversion = 1 THEN r.id_cliente_contrato END AS contrato,
           r.tecnico, r.empresa, t.primeiro_procedimento AS causa, r.cidade, r.descricao_regiao,
           r.status_os,
           COALESCE(g.cto_latitude, r.cto_latitude) AS cto_latitude,
           COALESCE(g.cto_longitude, r.cto_longitude) AS cto_longitude,
           r.data_agendamento, r.data_abertura_os, r.hora_abertura_os, r.data_finalizacao_os,
           r.adminversion, r.final_login,
           CASE WHEN r.adminversion = 3 THEN CAST(s.id_adm AS VARCHAR) || '.1@example.com' END
               AS final_login_2,
           reg.regional AS Regional, sc.categoria AS descricao_os,
           g.dslam_projeto, g.hostname, g.primaria, g.caixa, r.descricao AS _descricao
    FROM resolved r
    LEFT JOIN cur s ON s.id_planos_usuarios = r.id_cliente_contrato
    LEFT JOIN golden g ON g.login = r.final_login
    LEFT JOIN tickets t ON t.numero_protocolo = r.numero_protocolo
    LEFT JOIN regions reg ON reg.cidade = r.cidade
    LEFT JOIN service_categories sc ON sc.descricao = r.descricao
)
SELECT DISTINCT a.ordem_servico, a.seq AS id, a.comentario, a.usuario,
       date_trunc('second', a.event_ts) AS data_comentario
FROM annotations a
WHERE CAST(timezone('UTC', a.event_ts) AS DATE) = DATE '2024-01-15'
  AND a.ordem_servico IN (
      SELECT so FROM labelled
      WHERE data_abertura_os = DATE '2024-01-15'
        AND _descricao IN ('Manutenção/Suporte - Moto Desk', 'Manutenção / Suporte',
                           'COP - Correção de Ativação')
        AND final_login IS NOT NULL
        AND status_os NOT IN ('Cancelado', 'Interrompido'))
