-- Latest identity and latest record of each detail section per account, side by side.
WITH ident AS (
    SELECT * FROM user_identity QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), sec AS (
    SELECT * FROM user_detail
    QUALIFY row_number() OVER (PARTITION BY user_id, section ORDER BY updated_at DESC, detail_id DESC) = 1
)
SELECT a.id AS user_id, i.full_name, i.id_number, i.birth_date, timezone('UTC', i.created_at) AS identity_at,
       p.profile.gender AS gender, p.profile.education AS education, p.profile.address AS address,
       j.job.company AS company, j.job.position AS position, j.job.monthly_income AS monthly_income,
       b.bankcard.bank_name AS bank_name, b.bankcard.card_no AS card_no,
       c.contact.relation AS relation, c.contact.contact_name AS contact_name, c.contact.contact_phone AS contact_phone
FROM user_account a
LEFT JOIN ident i ON i.user_id = a.id
LEFT JOIN sec p ON p.user_id = a.id AND p.section = 'profile'
LEFT JOIN sec j ON j.user_id = a.id AND j.section = 'job'
LEFT JOIN sec b ON b.user_id = a.id AND b.section = 'bankcard'
LEFT JOIN sec c ON c.user_id = a.id AND c.section = 'contact'
