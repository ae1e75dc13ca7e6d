-- uses: build_metrics, collect_posts
WITH expected AS (
    SELECT brand_id, unnest((SELECT list(DISTINCT run_date) FROM export_files)) AS run_date
    FROM brands
), linkedin AS (
    SELECT run_date, brand_id,
        CASE
            WHEN bool_or(discarded) THEN 'corrupt'
            WHEN count(*) = 2 THEN 'complete'
            WHEN min(feed) = 'metrics' THEN 'no_posts'
            ELSE 'no_metrics'
        END AS status
    FROM detect_corrupt_exports JOIN social_accounts USING (account_id)
    GROUP BY run_date, brand_id
), metrics AS (
    SELECT updated_at::DATE AS run_date, brand_id, count(*) AS metric_count
    FROM build_metrics JOIN social_accounts USING (account_id) GROUP BY ALL
), posts AS (
    SELECT run_date, brand_id, count(*) AS post_count
    FROM collect_posts JOIN social_accounts USING (account_id) GROUP BY ALL
)
SELECT run_date, brand_id, coalesce(status, 'no_data') AS linkedin_status,
    coalesce(metric_count, 0) AS metric_rows, coalesce(post_count, 0) AS post_rows,
    run_date IN (SELECT run_date FROM metrics) AS run_has_metrics,
    run_date IN (SELECT run_date FROM posts) AS run_has_posts
FROM expected
LEFT JOIN linkedin USING (run_date, brand_id)
LEFT JOIN metrics USING (run_date, brand_id)
LEFT JOIN posts USING (run_date, brand_id)
