-- The members' target after the changes from the high-water mark on.
-- uses: accepted_changes
WITH mark AS (
    SELECT max(try_strptime(high_water_mark, '%Y-%m-%d %H:%M:%S')) AS reached
    FROM run_log
    WHERE status = 'SUCCESS' AND source_system = 'MYSQL' AND source_table = 'member_updates'
      AND regexp_full_match(high_water_mark, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
), batch AS (
    SELECT accepted_changes.* FROM accepted_changes, mark
    WHERE reached IS NULL OR updated_at::TIMESTAMP >= reached
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_id::BIGINT DESC) = 1
)
SELECT b.*, t.tier, if(t.member_id IS NULL, 'inserted', 'updated') AS load_action
FROM batch b LEFT JOIN member_target t ON t.member_id = b.member_id
UNION ALL
SELECT *, 'kept' FROM member_target ANTI JOIN batch USING (member_id)
