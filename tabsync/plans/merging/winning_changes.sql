-- The last accepted change of each member.
-- uses: accepted_changes
SELECT * FROM accepted_changes
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY update_id::BIGINT DESC) = 1
