-- uses: judged_posts
SELECT account_id, count(*) AS post_rows,
    count(*) FILTER (state = 'no_text') AS no_text_rows,
    count(*) FILTER (state = 'no_rate') AS no_rate_rows,
    count(*) FILTER (state = 'scorable') AS scorable_rows,
    scorable_rows >= 3 AS eligible
FROM judged_posts
GROUP BY account_id
