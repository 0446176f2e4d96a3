-- Every non-null reading in the reporting unit: IDR / 2041, MYR * 7.7, SGD / 2, USD * 1, 6 decimals.
SELECT reading_id, account_id, supplier, timezone('UTC', themoment) AS themoment,
       CAST(CASE currency
            WHEN 'IDR' THEN sign(balance) * ((2 * abs(CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) + 2041) // 4082) / 1000000.0
            WHEN 'MYR' THEN round(balance * 7.7, 6)
            WHEN 'SGD' THEN sign(balance) * ((2 * abs(CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) + 2) // 4) / 1000000.0
            WHEN 'USD' THEN balance
       END AS DECIMAL(24,6)) AS balance_norm
FROM balance_reading WHERE balance IS NOT NULL
