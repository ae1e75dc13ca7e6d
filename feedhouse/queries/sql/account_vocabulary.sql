-- uses: post_terms, eligible_accounts
SELECT account_id, term, sum(occurrences)::BIGINT AS total_count, count(*) AS post_count,
    row_number() OVER (PARTITION BY account_id ORDER BY total_count DESC, term)::INT AS term_rank,
    ln((1 + scorable_rows) / (1 + post_count)) + 1 AS idf
FROM post_terms JOIN judged_posts USING (post_id) JOIN eligible_accounts USING (account_id)
WHERE state = 'scorable' AND eligible
GROUP BY account_id, term, scorable_rows
HAVING post_count >= 2
QUALIFY term_rank <= 500
