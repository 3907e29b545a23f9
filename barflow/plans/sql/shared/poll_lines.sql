-- Each line of each distinct answer, its header's positions of time and numbers, and its bar time.
WITH lines AS (
    SELECT *, unnest(string_split(response, chr(10))) AS line,
           generate_subscripts(string_split(response, chr(10)), 1) AS line_no,
           list_transform(string_split(split_part(response, chr(10), 1), ','),
                          lambda f: lower(trim(f, ' '))) AS header
    FROM (SELECT DISTINCT * FROM feed_polls)
),
split AS (
    SELECT poll_id, symbol, line, line_no, header,
           list_transform(string_split(line, ','), lambda f: trim(f, ' ')) AS fields,
           [coalesce(list_position(header, 'datetime'), list_position(header, 'date')),
            list_position(header, 'open'), list_position(header, 'high'), list_position(header, 'low'),
            list_position(header, 'close'), list_position(header, 'volume')] AS places
    FROM lines
),
timed AS (
    SELECT *, list_count(places) = 6 AS has_columns,
           try_strptime(fields[places[1]][1:19], '%Y-%m-%d %H:%M:%S') AS wall,
           fields[places[1]][20:] AS shift,
           regexp_full_match(fields[places[1]],
               '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-5][0-9])?') AS is_time
    FROM split
)
SELECT *,
       CASE WHEN NOT (has_columns AND is_time AND line_no > 1 AND len(fields) = len(header)) THEN NULL
            -- The first hour of a repeated pair is an hour after the wall time an hour before it.
            WHEN shift = '' AND hour(wall) = 1
            THEN timezone('America/New_York', wall - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
            WHEN shift = '' THEN timezone('America/New_York', wall)
            WHEN wall IS NOT NULL THEN try_cast(fields[places[1]] AS TIMESTAMPTZ) END AS bar_time
FROM timed
