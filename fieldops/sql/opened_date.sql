-- Calendar date of each order's opening time.
SELECT so, CAST(data_abertura_os AS DATE) AS data_abertura_os FROM service_orders
