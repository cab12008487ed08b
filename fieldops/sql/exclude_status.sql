-- Orders with a status other than Cancelado and Interrompido.
SELECT * FROM service_orders
WHERE status_os IS NOT NULL AND status_os NOT IN ('Cancelado', 'Interrompido')
