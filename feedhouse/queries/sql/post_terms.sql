-- uses: feed_words
SELECT post_id, term, word_count, count(*) AS occurrences
FROM (
    SELECT post_id, word AS term, 1 AS word_count FROM feed_words
    UNION ALL
    SELECT a.post_id, a.word || ' ' || b.word, 2
    FROM feed_words a JOIN feed_words b ON a.post_id = b.post_id AND b.place = a.place + 1
)
GROUP BY ALL
