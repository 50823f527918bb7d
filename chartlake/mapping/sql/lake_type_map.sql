SELECT source_name, table_name, position, column_name, data_type,
       CASE WHEN source_type NOT IN ('postgres', 'sqlite') THEN 'STRING'
            WHEN t = 'integer' THEN 'INT'
            WHEN t IN ('numeric', 'decimal') THEN 'DECIMAL'
            WHEN t IN ('bigint', 'smallint', 'date', 'timestamp', 'boolean') THEN upper(t)
            WHEN source_type = 'postgres' THEN CASE t WHEN 'timestamp without time zone' THEN 'TIMESTAMP'
                WHEN 'double precision' THEN 'DOUBLE' WHEN 'real' THEN 'FLOAT' ELSE 'STRING' END
            WHEN t = 'int' THEN 'INT'
            WHEN t = 'tinyint' THEN 'SMALLINT'
            WHEN t = 'datetime' THEN 'TIMESTAMP'
            WHEN t IN ('real', 'double', 'float') THEN 'DOUBLE' ELSE 'STRING' END AS lake_type,
       regexp_matches(lower(column_name), 'naissance|date_naiss|dob|birth') AS is_birth_column
FROM (SELECT *, lower(data_type) AS t FROM current_entries) WHERE column_name IS NOT NULL
