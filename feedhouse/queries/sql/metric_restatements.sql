-- uses: build_metrics
SELECT later.account_id, later.metric_date, later.updated_at,
    earlier.updated_at AS previous_updated_at,
    later.impressions, earlier.impressions AS previous_impressions,
    later.engagements, earlier.engagements AS previous_engagements,
    later.followers_gained, earlier.followers_gained AS previous_followers_gained,
    date_diff('day', later.metric_date, later.updated_at)::INT AS days_late
FROM build_metrics later
ASOF JOIN build_metrics earlier
    ON later.row_hash = earlier.row_hash AND later.updated_at > earlier.updated_at
WHERE later.impressions IS DISTINCT FROM earlier.impressions
    OR later.engagements IS DISTINCT FROM earlier.engagements
    OR later.followers_gained IS DISTINCT FROM earlier.followers_gained
