-- The last change of each member, accepted or not, and how many rows it superseded.
SELECT member_id, * EXCLUDE (member_id), count(*) OVER (PARTITION BY member_id) - 1 AS superseded_rows
FROM member_updates
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_id DESC) = 1
