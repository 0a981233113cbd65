-- Each config's wave: one more than the longest chain of loads into its source, unless a cycle feeds it.
-- uses: reachable_tables
WITH RECURSIVE endless AS (
    SELECT DISTINCT downstream_table AS name FROM reachable_tables
    WHERE upstream_table IN (
        SELECT a.upstream_table FROM reachable_tables a JOIN reachable_tables b
        ON a.downstream_table = b.upstream_table AND b.downstream_table = a.upstream_table
    )
), chains(name, links) AS (
    SELECT source, 0 FROM table_links WHERE source NOT IN (SELECT name FROM endless)
    UNION
    SELECT target, links + 1 FROM chains JOIN table_links ON source = name
    WHERE source <> target AND target NOT IN (SELECT name FROM endless)
)
SELECT config_id, max(links) + 1 AS wave, max(links) IS NULL AS blocked
FROM table_links LEFT JOIN chains ON name = source
GROUP BY config_id
