-- Order descriptions unknown to the service category lookup, with their order counts.
SELECT descricao, count(*) AS orders
FROM service_orders o
WHERE NOT EXISTS (SELECT 1 FROM service_categories c WHERE c.descricao = o.descricao)
GROUP BY descricao
