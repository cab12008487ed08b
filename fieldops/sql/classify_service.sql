-- Service category of each order's description, by exact text.
SELECT o.so, o.descricao, c.categoria AS descricao_os
FROM service_orders o
LEFT JOIN service_categories c ON c.descricao = o.descricao
