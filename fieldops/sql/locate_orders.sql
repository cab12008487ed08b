-- Median place of the fibre terminals of orders that have no coordinates.
WITH worklist AS (SELECT * FROM {worklist_by_day}),
lost AS (
    SELECT so FROM worklist
    GROUP BY so
    HAVING NOT bool_or(coalesce(NOT isnan(cto_latitude) AND NOT isnan(cto_longitude), false))
),
terminals AS (
    SELECT DISTINCT r.so, r.adminversion, r.id_cto
    FROM {resolve_login} r
    JOIN lost USING (so)
    WHERE r.final_login IS NOT NULL AND r.status_os NOT IN ('Cancelado', 'Interrompido')
      AND r.data_abertura_os BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
      AND r.descricao IN ('Manutenção/Suporte - Moto Desk', 'Manutenção / Suporte', 'COP - Correção de Ativação')
),
recorded AS (
    SELECT DISTINCT 3 AS adminversion, id_cto, id_planos_usuarios AS contract,
           CASE WHEN NOT isnan(cto_latitude) THEN cto_latitude END AS lat,
           CASE WHEN NOT isnan(cto_longitude) THEN cto_longitude END AS lon
    FROM subscriber_plans
    UNION ALL
    SELECT DISTINCT 1, cto_id, id_prospeccao_plano, CASE WHEN NOT isnan(latitude_cto) THEN latitude_cto END,
           CASE WHEN NOT isnan(longitude_cto) THEN longitude_cto END
    FROM prospect_plans
),
sorted AS (
    SELECT adminversion, id_cto, list_sort(list(lat) FILTER (WHERE lat IS NOT NULL)) AS lats,
           list_sort(list(lon) FILTER (WHERE lon IS NOT NULL)) AS lons, count(coalesce(lat, lon)) AS contracts
    FROM recorded
    WHERE id_cto IS NOT NULL
    GROUP BY adminversion, id_cto
)
SELECT t.so, t.adminversion, t.id_cto,
       (lats[(len(lats) + 1) // 2] + lats[len(lats) // 2 + 1]) / 2 AS latitude,
       (lons[(len(lons) + 1) // 2] + lons[len(lons) // 2 + 1]) / 2 AS longitude,
       coalesce(contracts, 0) AS contracts
FROM terminals t
LEFT JOIN sorted s ON s.adminversion = t.adminversion AND s.id_cto = t.id_cto
