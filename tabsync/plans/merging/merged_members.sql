-- The members' target after all changes.
-- uses: winning_changes
SELECT w.*, t.tier FROM winning_changes w LEFT JOIN member_target t ON t.member_id = w.member_id
UNION ALL
SELECT * FROM member_target ANTI JOIN winning_changes USING (member_id)
