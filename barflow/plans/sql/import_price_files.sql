WITH files AS (
    SELECT *, string_split(file_path, '/')[-1] AS name,
           string_split_regex(if(content[1] = chr(65279), content[2:], content), '\r\n|\n|\r') AS lines,
           [lower(trim(f, ' "')) FOR f IN string_split(lines[1], ',')] AS header,
           [list_position(header, wanted)
            FOR wanted IN ['date', 'open', 'high', 'low', 'close', 'adj close', 'volume']] AS places
    FROM price_files
),
split AS (
    SELECT file_id, name[:-5] AS symbol, modified_at, len(header) AS width, places,
           generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS fields
    FROM files
    WHERE lower(name) LIKE '_%.csv'
      AND list_has_all(header, ['date', 'open', 'high', 'low', 'close', 'volume'])
),
typed AS (
    SELECT *, [trim(fields[place], ' "') FOR place IN places] AS texts,
           [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
            FOR f IN texts] AS numbers,
           CASE WHEN regexp_full_match(texts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND texts[1] >= '0001'
                THEN try_cast(texts[1] AS DATE) END AS trade_date
    FROM split
    WHERE len(fields) = width
)
SELECT file_id, line_no::INTEGER AS line_no, symbol, trade_date, numbers[2] AS open, numbers[3] AS high,
       numbers[4] AS low, numbers[5] AS close, numbers[6] AS adj_close,
       CASE WHEN abs(numbers[7]) < 1e15 AND numbers[7] = floor(numbers[7]) THEN numbers[7]::BIGINT END AS volume,
       modified_at AS loaded_at,
       trade_date IS NOT NULL AND row_number() OVER (
           PARTITION BY symbol, trade_date ORDER BY file_id DESC, line_no DESC) = 1 AS is_current
FROM typed
WHERE lower(texts[1]) <> 'date'
