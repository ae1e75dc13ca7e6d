-- The posts with a usable embedding, scaled to unit length; a zero vector stays zero.
SELECT post_id, account_id, post_text, engagement_rate,
    list_transform(raw, lambda x: if(norm > 0, x / norm, 0))::DOUBLE[32] AS vector
FROM (
    SELECT *, embedding::DOUBLE[] AS raw,
        sqrt(list_sum(list_transform(raw, lambda x: x * x))) AS norm
    FROM post_feed
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
)
