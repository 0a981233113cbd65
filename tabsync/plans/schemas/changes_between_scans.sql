-- The columns that differ between each scan of a table and the one before.
-- uses: scanned_columns
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY database_name, table_name ORDER BY scanned_at) AS turn
    FROM scanned_columns
), compared AS (
    SELECT database_name, table_name, turn, column_name,
           CASE WHEN o.data_type IS NULL THEN 'ADD' WHEN n.data_type IS NULL THEN 'REMOVE'
                WHEN o.data_type <> n.data_type THEN 'MODIFY'
                WHEN o.column_type <> n.column_type THEN 'RESIZE' END AS change_kind,
           o.column_type AS old_column_type, n.column_type AS new_column_type
    FROM numbered n FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM numbered) o
    USING (database_name, table_name, turn, column_name)
)
SELECT database_name, table_name, scanned_at, column_name, change_kind, old_column_type, new_column_type
FROM compared JOIN (SELECT DISTINCT database_name, table_name, turn, scanned_at FROM numbered)
USING (database_name, table_name, turn)
WHERE turn > 1 AND change_kind IS NOT NULL
