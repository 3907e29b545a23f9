-- Each raw line's trimmed fields, what they give as numbers and as dates, and the line's status.
SELECT line_id, symbol, fields,
       list_transform(fields, lambda f: CASE
           WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS numbers,
       list_transform(fields, lambda f: CASE
           WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f >= '0001'
           THEN try_cast(f AS DATE) END) AS dates,
       CASE WHEN fields IS NULL OR len(fields) <> 7 THEN 'malformed'
            WHEN lower(fields[1]) = 'date' THEN 'header' ELSE 'data' END AS status
FROM (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS fields
    FROM daily_lines
)
