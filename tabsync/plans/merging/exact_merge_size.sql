-- The rows of the batch and the target, and the different keys in the batch and in both.
SELECT count(member_id) AS batch_rows, (SELECT count(*) FROM member_target) AS target_rows,
       count(DISTINCT member_id) AS batch_keys,
       (SELECT count(member_id)
        FROM (SELECT member_id FROM member_updates UNION SELECT member_id FROM member_target)) AS merged_rows
FROM member_updates
