-- Every tickets row as stored.
SELECT numero_protocolo, id_cliente_contrato, adminversion, primeiro_procedimento FROM tickets
