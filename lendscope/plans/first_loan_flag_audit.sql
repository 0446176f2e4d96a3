-- Loans whose stored first-loan flag is null or differs from the user's loan history.
WITH d AS (
    SELECT id, user_id, created_at, is_first_success_loan,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1 AS derived
    FROM bill
)
SELECT id AS bill_id, user_id, timezone('UTC', created_at) AS created_at, is_first_success_loan AS stored_flag,
       derived AS derived_flag
FROM d WHERE is_first_success_loan IS NULL OR is_first_success_loan <> derived
