-- The feed with an account's calendar month as its "account".
SELECT post_id, post_text, engagement_rate,
    {'account': account_id, 'month': date_trunc('month', posted_at)::DATE} AS account_id
FROM main.post_feed
WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
