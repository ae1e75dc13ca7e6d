-- uses: account_days
WITH expected AS (
    SELECT account_id, unnest(generate_series(
        min(metric_day), (SELECT max(metric_day) FROM account_days), INTERVAL 1 DAY
    ))::DATE AS metric_day
    FROM account_days GROUP BY account_id
), missing AS (
    SELECT *,
        metric_day - row_number() OVER (PARTITION BY account_id ORDER BY metric_day)::INT AS stretch
    FROM expected ANTI JOIN account_days USING (account_id, metric_day)
)
SELECT account_id, min(metric_day) AS gap_start, max(metric_day) AS gap_end,
    count(*)::INT AS missing_days,
    max(metric_day) = (SELECT max(metric_day) FROM account_days) AS still_open
FROM missing
GROUP BY account_id, stretch
