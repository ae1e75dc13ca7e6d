-- The collected posts as a feed whose "account" is an account in one run.
-- uses: collect_posts
SELECT row_number() OVER () AS post_id, post_text, engagement_rate,
    {'account': account_id, 'run': run_date} AS account_id
FROM collect_posts
