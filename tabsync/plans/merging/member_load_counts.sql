-- What loading all member changes does to the target.
-- uses: accepted_changes
SELECT rows_read, insert_count, accepted - insert_count AS update_count,
       rows_read - accepted AS reject_count, kept_count
FROM (
    SELECT (SELECT count(*) FROM member_updates) AS rows_read,
           (SELECT count(*) FROM accepted_changes) AS accepted,
           (SELECT count(DISTINCT member_id)
            FROM accepted_changes ANTI JOIN member_target USING (member_id)) AS insert_count,
           (SELECT count(*) FROM member_target ANTI JOIN accepted_changes USING (member_id)) AS kept_count
)
