-- Region of each order's city, by exact spelling.
SELECT o.so, o.cidade, r.regional AS Regional
FROM service_orders o
LEFT JOIN (SELECT DISTINCT cidade, regional FROM city_regions) r ON r.cidade = o.cidade
