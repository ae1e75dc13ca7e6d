-- uses: migrate_metrics, migrate_posts, migrate_terms
WITH sources AS (
    SELECT 'metrics' AS target, chan, acc, account_id, row_hash FROM converted_metrics
    UNION ALL SELECT 'posts', chan, acc, account_id, row_hash FROM converted_posts
    UNION ALL SELECT 'terms', chan, acc, account_id, row_hash FROM converted_terms
), written AS (
    SELECT 'metrics' AS target, row_hash FROM migrate_metrics
    UNION ALL SELECT 'posts', row_hash FROM migrate_posts
    UNION ALL SELECT 'terms', row_hash FROM migrate_terms
)
SELECT target, chan, acc, account_id, count(*) AS source_rows,
    count(*) - count(account_id) AS unknown_rows,
    count(DISTINCT written.row_hash) AS written_rows,
    count(account_id) - count(written.row_hash) AS clash_rows,
    count(written.row_hash) - written_rows AS copy_rows
FROM sources LEFT JOIN written USING (target, row_hash)
GROUP BY target, chan, acc, account_id
