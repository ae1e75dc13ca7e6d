-- The legacy posts as a feed.
-- uses: legacy_accounts
SELECT *, row_number() OVER () AS post_id
FROM legacy_posts LEFT JOIN legacy_accounts USING (chan, acc)
