-- Acquisition funnel per registration month and channel over all accounts.
WITH acc AS (
    SELECT id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
           CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'none' ELSE lower(trim(channel)) END AS channel
    FROM user_account
), g AS (
    SELECT month, channel, count(*) AS n,
           count(*) FILTER (WHERE id IN (SELECT user_id FROM user_identity)) AS i,
           count(*) FILTER (WHERE id IN (SELECT user_id FROM application)) AS a,
           count(*) FILTER (WHERE id IN (SELECT user_id FROM bill)) AS f
    FROM acc GROUP BY 1, 2
)
SELECT month, channel, CAST(n AS BIGINT) AS accounts, CAST(i AS BIGINT) AS identified, CAST(a AS BIGINT) AS applied,
       CAST(f AS BIGINT) AS funded,
       CAST((2000 * i + n) // (2 * n) AS INTEGER) AS identified_rate,
       CAST((2000 * a + n) // (2 * n) AS INTEGER) AS applied_rate,
       CAST((2000 * f + n) // (2 * n) AS INTEGER) AS funded_rate
FROM g ORDER BY month, channel
