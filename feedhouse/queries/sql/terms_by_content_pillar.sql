-- uses: posts_by_pillar as post_feed, term_scores
SELECT account_id.brand AS brand_id, account_id.pillar AS content_pillar_id,
    account_id.name AS label_name, term, engagement_score, post_count
FROM term_scores
