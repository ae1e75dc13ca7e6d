-- uses: migrate_terms, top_engagement_terms
SELECT * FROM top_engagement_terms
UNION ALL BY NAME
SELECT * FROM migrate_terms ANTI JOIN top_engagement_terms USING (account_id)
