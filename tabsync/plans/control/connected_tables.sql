-- The least table that each table is connected to, and the size of its group.
-- uses: table_links
WITH RECURSIVE edges AS (
    SELECT source, target FROM table_links UNION SELECT target, source FROM table_links
), reached(origin, table_name) AS (
    SELECT source, source FROM edges
    UNION
    SELECT origin, target FROM reached JOIN edges ON source = table_name WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT table_name, min(origin) AS group_name FROM reached GROUP BY table_name)
