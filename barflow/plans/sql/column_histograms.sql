WITH placed AS (
    SELECT symbol, column_name, min(v) OVER g AS lowest,
           CASE WHEN max(v) OVER g > lowest THEN ceil(log2(count(*) OVER g))::INTEGER + 1 ELSE 1 END AS k,
           (max(v) OVER g - lowest) / k AS w,
           CASE WHEN w > 0 THEN least(k - 1, floor((v - lowest) / w + 1e-9)) ELSE 0 END AS own_bin
    FROM {daily_cells}
    WHERE v IS NOT NULL
    WINDOW g AS (PARTITION BY symbol, column_name)
)
SELECT symbol, column_name, bin_no, lowest + bin_no * w AS bin_low, bin_low + w AS bin_high,
       count(*) FILTER (own_bin = bin_no) AS n_values
FROM (SELECT *, unnest(range(k))::INTEGER AS bin_no FROM placed)
GROUP BY symbol, column_name, bin_no, lowest, w
