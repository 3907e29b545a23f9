-- The versions whose bar was later than every one that had arrived before for their session.
SELECT *
FROM {minute_versions}
QUALIFY coalesce(bar_time > max(bar_time) OVER (
    PARTITION BY symbol, session_date ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
