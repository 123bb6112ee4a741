-- Payment attempts of one calendar day at merchants of one country (exact country match).
SELECT t.transaction_id, t.amount, t.declined, c.company_name, t."timestamp", t.card_id,
       t.product_ids, t.user_id, t.business_id, c.country
FROM transactions_clean t
JOIN companies_clean c ON t.business_id = c.company_id
WHERE CAST(t."timestamp" AS DATE) = DATE '{day}'
  AND c.country = '{country}'
