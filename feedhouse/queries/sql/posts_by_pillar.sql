-- The stored posts as a feed whose "account" is a brand's content pillar.
SELECT row_hash AS post_id, post_text, engagement_rate,
    {'brand': a.brand_id, 'pillar': label_id, 'name': label_name} AS account_id
FROM stored_posts
JOIN social_accounts a USING (account_id)
JOIN label_options ON label_kind = 'content_pillar' AND label_id = content_pillar_id
