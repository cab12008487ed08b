-- Every order paired with each ticket row of its ticket number.
SELECT o.so, o.numero_protocolo, o.tecnico, o.empresa, o.descricao, o.status_os,
       o.descricao_regiao, o.cidade, o.data_agendamento, o.data_abertura_os,
       o.data_finalizacao_os, t.id_cliente_contrato, t.adminversion
FROM service_orders o
JOIN tickets t ON o.numero_protocolo = t.numero_protocolo
