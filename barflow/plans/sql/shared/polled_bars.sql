-- The typed bars of all answers.
SELECT poll_id, line_no::INTEGER AS line_no, symbol, bar_time, numbers[places[2]] AS open,
       numbers[places[3]] AS high, numbers[places[4]] AS low, numbers[places[5]] AS close,
       numbers[places[6]] AS volume
FROM (
    SELECT *, list_transform(fields, lambda f: CASE
               WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS numbers
    FROM {poll_lines}
    WHERE bar_time IS NOT NULL
)
