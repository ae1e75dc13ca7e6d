-- The stored posts with a place for which the feed has an embedding.
-- uses: unit_vectors
SELECT row_hash, account_id, post_text, umap_x, umap_y, vector
FROM stored_posts JOIN unit_vectors USING (account_id, post_text)
WHERE isfinite(umap_x) AND isfinite(umap_y)
QUALIFY post_id = min(post_id) OVER (PARTITION BY row_hash)
