-- uses: account_days
WITH spells AS (
    SELECT *, coalesce(followers_gained, 0) - coalesce(unfollows, 0) AS net_change,
        count(followers_total) OVER (PARTITION BY account_id ORDER BY metric_day) AS spell
    FROM account_days
)
SELECT account_id, metric_day, net_change,
    if(spell = 0, NULL, sum(coalesce(followers_total, net_change)) OVER (
        PARTITION BY account_id, spell ORDER BY metric_day))::BIGINT AS followers_total,
    if(spell = 0, 'unknown', if(spells.followers_total IS NULL, 'derived', 'stored')) AS basis
FROM spells
