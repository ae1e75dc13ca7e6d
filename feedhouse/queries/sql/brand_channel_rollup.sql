-- uses: account_days
SELECT brand_id, month_start, scope AS channel, count(*) AS account_days,
    sum(impressions)::BIGINT AS impressions, sum(engagements)::BIGINT AS engagements,
    sum(followers_gained)::BIGINT AS followers_gained,
    if(sum(impressions) FILTER (has_both) = 0, 0,
        sum(engagements) FILTER (has_both) / sum(impressions) FILTER (has_both)) AS engagement_rate
FROM (
    SELECT *, date_trunc('month', metric_day)::DATE AS month_start,
        unnest([channel, 'ALL']) AS scope,
        impressions IS NOT NULL AND engagements IS NOT NULL AS has_both
    FROM account_days JOIN social_accounts USING (account_id)
)
GROUP BY brand_id, month_start, scope
