-- The column entries of the current scans, named or not.
SELECT source_name, table_name, source_type, place::INT AS position, entry.name AS column_name, entry.data_type,
       entry.fk
FROM (SELECT *, unnest(table_columns) AS entry, generate_subscripts(table_columns, 1) AS place FROM current_scans)
