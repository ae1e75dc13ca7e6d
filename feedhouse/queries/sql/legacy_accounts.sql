-- The account of each pair of legacy codes.
SELECT if(channel = 'X', 'x', 'lin') AS chan, legacy_code AS acc, min(account_id) AS account_id
FROM social_accounts JOIN brands USING (brand_id)
WHERE channel IN ('X', 'LinkedIn')
GROUP BY ALL
