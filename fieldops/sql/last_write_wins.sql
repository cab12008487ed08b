-- Last delivered change of each order.
SELECT change_id, observed_at, so, numero_protocolo, tecnico, empresa, descricao, status_os,
       descricao_regiao, cidade, data_agendamento, data_abertura_os, data_finalizacao_os
FROM (
    SELECT *, row_number() OVER (PARTITION BY so ORDER BY change_id DESC) AS rn
    FROM order_changes
) WHERE rn = 1
