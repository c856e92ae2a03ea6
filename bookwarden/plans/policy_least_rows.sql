-- The least row of each non-null policy id.
SELECT DISTINCT ON (policy_id) * FROM policies WHERE policy_id IS NOT NULL ORDER BY ALL NULLS LAST
