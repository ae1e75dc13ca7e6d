-- uses: check_feed_completeness
WITH runs AS (
    SELECT DISTINCT run_date FROM export_files
), expected AS (
    SELECT account_id, unnest((SELECT list(run_date) FROM runs)) AS run_date FROM connected_accounts
), found AS (
    SELECT run_date, 'unrouted_file' AS code FROM route_exports
    WHERE brand_id IS NULL OR channel IS NULL
    UNION ALL
    SELECT run_date, 'unknown_account' FROM route_exports
    WHERE brand_id IS NOT NULL AND channel IS NOT NULL AND account_id IS NULL
    UNION ALL
    SELECT run_date, 'bad_date' FROM export_records WHERE day IS NULL
    UNION ALL
    SELECT run_date, 'metrics_failed' FROM expected
    ANTI JOIN account_replies USING (run_date, account_id)
    UNION ALL
    SELECT run_date, 'listing_failed' FROM expected
    ANTI JOIN (SELECT * FROM walk_media_pages WHERE listing_complete) USING (run_date, account_id)
    UNION ALL
    SELECT run_date, 'insights_failed' FROM listed_posts WHERE insights IS NULL
    UNION ALL
    SELECT run_date, 'corrupt_export' FROM detect_corrupt_exports WHERE discarded
    GROUP BY run_date, account_id
    UNION ALL
    SELECT run_date, 'missing_feed' FROM check_feed_completeness
    WHERE linkedin_status IN ('no_metrics', 'no_posts', 'no_data')
), codes AS (
    SELECT *, unnest((SELECT list(run_date) FROM runs)) AS run_date
    FROM (VALUES
        ('route', 'unrouted_file'), ('route', 'unknown_account'), ('extract', 'bad_date'),
        ('fetch', 'metrics_failed'), ('fetch', 'listing_failed'), ('fetch', 'insights_failed'),
        ('check', 'corrupt_export'), ('check', 'missing_feed')
    ) AS listed (stage, code)
)
SELECT run_date, stage, code, count(found.code) AS issue_count
FROM codes LEFT JOIN found USING (run_date, code)
GROUP BY ALL
