WITH cells AS (
    SELECT symbol, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field,
           unnest(numbers) AS as_number, unnest(dates) AS as_date,
           unnest(['trade_date', 'open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name
    FROM {line_fields}
    WHERE status = 'data'
)
SELECT symbol, column_no::INTEGER AS column_no, column_name, count(*) AS n_rows, 7 AS n_columns,
       count(*) FILTER (lower(field) NOT IN ('', 'null', 'nan')) AS n_present,
       CASE n_present WHEN 0 THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN count(as_number) THEN 'double' WHEN count(as_date) THEN 'date'
            ELSE 'string' END AS inferred_type,
       inferred_type IN ('bigint', 'double') AS is_numeric
FROM cells
GROUP BY symbol, column_no, column_name
