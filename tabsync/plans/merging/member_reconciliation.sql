-- How each member's row in the target compares with the source.
-- uses: winning_changes
WITH compared AS (
    SELECT s.member_id AS in_source, t.member_id AS in_target, list_filter([
        if(s.age IS DISTINCT FROM t.age, 'age', NULL),
        if(s.balance IS DISTINCT FROM t.balance, 'balance', NULL),
        if(s.email IS DISTINCT FROM t.email, 'email', NULL),
        if(s.full_name IS DISTINCT FROM t.full_name, 'full_name', NULL),
        if(s.joined_on IS DISTINCT FROM t.joined_on, 'joined_on', NULL),
        if(s.notes IS DISTINCT FROM t.notes, 'notes', NULL),
        if(s.town IS DISTINCT FROM t.town, 'town', NULL),
        if(s.updated_at IS DISTINCT FROM t.updated_at, 'updated_at', NULL),
        if(s.verified IS DISTINCT FROM t.verified, 'verified', NULL)
    ], lambda name: name IS NOT NULL) AS names
    FROM winning_changes s FULL JOIN member_target t ON s.member_id = t.member_id
)
SELECT coalesce(in_source, in_target) AS member_id,
       CASE WHEN in_target IS NULL THEN 'source_only' WHEN in_source IS NULL THEN 'target_only'
            WHEN len(names) = 0 THEN 'equal' ELSE 'different' END AS verdict,
       if(verdict = 'different', names, []) AS differing_columns
FROM compared
