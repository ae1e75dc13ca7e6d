-- The words of every post text of the feed, in order, without stop words.
-- uses: clean_post_text
SELECT post_id, word, row_number() OVER (PARTITION BY post_id ORDER BY place) AS place
FROM (
    SELECT post_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT post_id, regexp_extract_all(clean_text, '\pL{2,}') AS found FROM clean_post_text)
)
WHERE word NOT IN (SELECT word FROM stop_words)
