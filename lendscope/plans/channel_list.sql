-- Distinct acquisition channels after trimming and lower-casing; null or empty as 'none'.
SELECT DISTINCT CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'none' ELSE lower(trim(channel)) END AS channel
FROM user_account ORDER BY channel
