-- One row per answer, with its status.
WITH counted AS (
    SELECT poll_id, bool_and(has_columns) AS has_columns, count(bar_time) AS bars,
           count(*) FILTER (line_no > 1 AND bar_time IS NULL AND trim(line, ' ') <> '') AS rejected,
           max(bar_time) AS last_bar_time
    FROM {poll_lines}
    GROUP BY poll_id
)
SELECT poll_id, symbol, fetched_at,
       CASE WHEN coalesce(trim(response, ' ' || chr(10)), '') = '' THEN 'failed'
            WHEN NOT has_columns THEN 'bad_header' WHEN bars = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(bars, 0) AS n_bars, coalesce(rejected, 0) AS n_rejected, last_bar_time
FROM (SELECT DISTINCT * FROM feed_polls) LEFT JOIN counted USING (poll_id)
