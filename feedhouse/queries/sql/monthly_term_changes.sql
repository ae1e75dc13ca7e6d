-- uses: posts_by_month as post_feed, term_scores
WITH later AS (
    SELECT account_id.account AS account, account_id.month AS month_start, term, engagement_score
    FROM term_scores
), earlier AS (
    SELECT account, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, term,
        engagement_score AS previous_score
    FROM later
), compared AS (
    SELECT account, month_start FROM later INTERSECT SELECT account, month_start FROM earlier
)
SELECT account AS account_id, month_start, term, engagement_score, previous_score,
    CASE
        WHEN previous_score IS NULL THEN 'entered'
        WHEN engagement_score IS NULL THEN 'left'
        ELSE 'stayed'
    END AS movement
FROM (SELECT * FROM later FULL JOIN earlier USING (account, month_start, term))
JOIN compared USING (account, month_start)
