-- uses: converted_terms
SELECT * EXCLUDE (chan, acc)
FROM (SELECT DISTINCT * FROM converted_terms WHERE account_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY row_hash) = 1
