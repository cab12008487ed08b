-- Orders whose raw description is one of the three admitted repair descriptions.
SELECT * FROM service_orders
WHERE descricao IN ('Manutenção/Suporte - Moto Desk', 'Manutenção / Suporte',
                    'COP - Correção de Ativação')
