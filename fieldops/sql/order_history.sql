-- Every state of every order and the time for which it held.
WITH latest AS (
    SELECT *, row(numero_protocolo, tecnico, empresa, descricao, status_os, descricao_regiao, cidade,
                  data_agendamento, data_abertura_os, data_finalizacao_os) AS state
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY so, observed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM latest
    WINDOW w AS (PARTITION BY so ORDER BY observed_at)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT so, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY so ORDER BY observed_at) AS valid_to,
       numero_protocolo, tecnico, empresa, descricao, status_os, descricao_regiao, cidade,
       data_agendamento, data_abertura_os, data_finalizacao_os
FROM starts
