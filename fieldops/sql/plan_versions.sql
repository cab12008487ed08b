-- Current subscriber plan rows.
SELECT * FROM subscriber_plans WHERE recente = 1
