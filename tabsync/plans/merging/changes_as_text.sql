-- Every member change with all values as text.
SELECT member_id, update_id::VARCHAR AS update_id, full_name, email, age::VARCHAR AS age, town,
       balance::VARCHAR AS balance, verified::VARCHAR AS verified, joined_on::VARCHAR AS joined_on,
       updated_at::VARCHAR AS updated_at, notes
FROM member_updates
