-- The least number of loads from each table to each other table that it feeds.
-- uses: table_links
WITH RECURSIVE paths(upstream_table, downstream_table, hops) USING KEY (upstream_table, downstream_table) AS (
    SELECT DISTINCT source, source, 0 FROM table_links
    UNION ALL
    SELECT DISTINCT p.upstream_table, l.target, p.hops + 1
    FROM paths p JOIN table_links l ON l.source = p.downstream_table
    ANTI JOIN recurring.paths r ON r.upstream_table = p.upstream_table AND r.downstream_table = l.target
)
SELECT * FROM paths WHERE hops > 0
