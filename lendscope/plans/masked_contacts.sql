-- Contact phones and card numbers with their middle characters masked.
WITH src AS (
    SELECT detail_id, user_id, section, contact.contact_phone AS s, 4 AS a0, -3 AS b0 FROM user_detail
    WHERE section = 'contact' AND contact.contact_phone IS NOT NULL
    UNION ALL
    SELECT detail_id, user_id, section, bankcard.card_no AS s, 0 AS a0, -4 AS b0 FROM user_detail
    WHERE section = 'bankcard' AND bankcard.card_no IS NOT NULL
), b AS (
    SELECT *, length(s) AS n,
           least(greatest(CASE WHEN a0 < 0 THEN length(s) + a0 ELSE a0 END, 0), length(s)) AS a,
           least(greatest(CASE WHEN b0 < 0 THEN length(s) + b0 ELSE b0 END, 0), length(s)) AS e
    FROM src
)
SELECT detail_id, user_id, section,
       CASE WHEN e <= a THEN s ELSE substring(s, 1, a) || repeat('*', e - a) || substring(s, e + 1) END AS masked
FROM b
