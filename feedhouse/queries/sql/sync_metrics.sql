-- uses: build_metrics
SELECT * EXCLUDE (arrival)
FROM (
    SELECT *, 0 AS arrival FROM stored_metrics
    UNION ALL BY NAME SELECT *, 1 AS arrival FROM build_metrics
)
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY updated_at DESC NULLS LAST, arrival) = 1
