-- The member changes that have a key and no NUL character.
-- uses: changes_as_text
SELECT * FROM changes_as_text
WHERE member_id IS NOT NULL AND NOT contains(concat(member_id, full_name, email, town, notes), chr(0))
