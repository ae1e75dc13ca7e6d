-- The newest stored row of each account and calendar day.
SELECT *, metric_date::DATE AS metric_day
FROM stored_metrics
WHERE metric_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, metric_day ORDER BY updated_at DESC NULLS LAST, row_hash) = 1
