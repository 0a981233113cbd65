-- Every config with its key columns and the name of its target.
SELECT *, list_filter(pieces, lambda piece, i: list_position(pieces, piece) = i) AS key_columns,
       lower(nullif(trim(target_schema, ' '), '') || '.' || nullif(trim(target_table, ' '), '')) AS target_name
FROM (
    SELECT *, list_transform(split(coalesce(primary_key, ''), ','), lambda piece: lower(trim(piece, ' ')))
        AS pieces
    FROM load_configs
)
