-- The members' target after a batch of only email, age and town.
WITH contacts AS (
    SELECT member_id, email, age::VARCHAR AS age, town
    FROM member_updates
    WHERE member_id IS NOT NULL AND NOT contains(concat(member_id, email, town), chr(0))
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_id DESC) = 1
)
SELECT t.* REPLACE (c.member_id AS member_id, c.email AS email, c.age AS age, c.town AS town)
FROM contacts c LEFT JOIN member_target t ON t.member_id = c.member_id
UNION ALL
SELECT * FROM member_target ANTI JOIN contacts USING (member_id)
