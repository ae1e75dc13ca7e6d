-- uses: converted_metrics
-- The empty first part only puts the columns in the order of the table.
SELECT * FROM stored_metrics WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (chan, acc)
FROM (SELECT DISTINCT * FROM converted_metrics WHERE account_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY row_hash) = 1
