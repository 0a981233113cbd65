-- A target with just the source's columns, after all changes.
-- uses: merged_members
SELECT * EXCLUDE (tier) FROM merged_members
