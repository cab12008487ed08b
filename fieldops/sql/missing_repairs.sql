-- Live repair orders without a worklist row, and the first step that none of their rows passes.
WITH candidates AS (
    SELECT * FROM service_orders
    WHERE (data_abertura_os IS NULL OR CAST(data_abertura_os AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31')
      AND lower(strip_accents(regexp_replace(descricao, '\s', '', 'g')))
          IN ('manutencao/suporte-motodesk', 'manutencao/suporte', 'cop-correcaodeativacao')
      AND coalesce(status_os, '') NOT IN ('Cancelado', 'Interrompido')
),
judged AS (
    SELECT so, data_abertura_os, CASE
        WHEN data_abertura_os IS NULL THEN 1
        WHEN descricao NOT IN ('Manutenção/Suporte - Moto Desk', 'Manutenção / Suporte', 'COP - Correção de Ativação') THEN 2
        WHEN status_os IS NULL THEN 3
        WHEN NOT EXISTS (FROM tickets t WHERE t.numero_protocolo = c.numero_protocolo) THEN 4
        WHEN NOT EXISTS (FROM tickets t WHERE t.numero_protocolo = c.numero_protocolo AND adminversion IN (1, 3)) THEN 5
        ELSE 6 END AS step
    FROM candidates c
)
SELECT so, min(data_abertura_os) AS opened_at,
       ['opening', 'description', 'status', 'ticket', 'version', 'login'][max(step)] AS reason
FROM judged
WHERE so NOT IN (SELECT so FROM {worklist_by_day})
GROUP BY so
