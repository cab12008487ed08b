-- Time of day of each order's opening time, to the millisecond (truncated).
SELECT so, strftime(data_abertura_os, '%H:%M:%S.%g') AS hora_abertura_os FROM service_orders
