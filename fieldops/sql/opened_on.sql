-- Service orders opened on 2024-01-15 (wall-clock date of the opening time).
SELECT * FROM service_orders
WHERE data_abertura_os >= TIMESTAMP '2024-01-15 00:00:00'
  AND data_abertura_os < TIMESTAMP '2024-01-16 00:00:00'
