WITH last_polls AS (
    SELECT symbol, poll_id, fetched_at,
           if(polls.status = 'ok' AND models.status IS DISTINCT FROM 'ok', 'no_model', polls.status) AS status
    FROM {poll_statuses} polls LEFT JOIN {checked_models} models USING (symbol)
    QUALIFY poll_id = max(poll_id) OVER (PARTITION BY symbol)
),
bars AS (
    SELECT *, timezone('America/New_York', bar_time)::DATE AS session_date
    FROM {polled_bars} SEMI JOIN (SELECT * FROM last_polls WHERE status = 'ok') USING (poll_id)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, bar_time)
        AND session_date = max(session_date) OVER (PARTITION BY symbol)
),
inputs AS {intraday_indicators},
volumes AS (SELECT symbol, arg_max(volume, bar_time) AS unrounded FROM inputs GROUP BY symbol),
notes AS (
    SELECT map(['Excellent', 'Good', 'Fair', 'Poor'],
               ['High accuracy', 'Moderate accuracy', 'Acceptable accuracy', 'Low accuracy']) AS note
)
SELECT last_polls.*, panels.* EXCLUDE (symbol) REPLACE (unrounded AS last_volume),
       note[mae_grade] AS mae_note, note[rmse_grade] AS rmse_note, note[mape_grade] AS mape_note
FROM last_polls LEFT JOIN {dashboard_panels} panels USING (symbol) LEFT JOIN volumes USING (symbol), notes
