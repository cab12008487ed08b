-- Login of each prospect account: account number and suffix.
SELECT id_prospeccao_plano, id_adm, CAST(id_adm AS VARCHAR) || '.1@example.com' AS login_adm
FROM prospect_accounts
