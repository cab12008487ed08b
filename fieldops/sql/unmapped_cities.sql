-- City spellings of orders unknown to the region lookup, with their order counts.
SELECT cidade, count(*) AS orders
FROM service_orders o
WHERE NOT EXISTS (SELECT 1 FROM city_regions r WHERE r.cidade = o.cidade)
GROUP BY cidade
