-- Distinct credit limits, ascending.
SELECT DISTINCT credit_max FROM user_account WHERE credit_max IS NOT NULL ORDER BY credit_max
