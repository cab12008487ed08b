-- Most recently observed change of each order (ties: last delivered).
SELECT change_id, observed_at, so, numero_protocolo, tecnico, empresa, descricao, status_os,
       descricao_regiao, cidade, data_agendamento, data_abertura_os, data_finalizacao_os
FROM (
    SELECT *, row_number() OVER (PARTITION BY so ORDER BY observed_at DESC, change_id DESC) AS rn
    FROM order_changes
) WHERE rn = 1
