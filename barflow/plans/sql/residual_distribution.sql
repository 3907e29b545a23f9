WITH placed AS (
    SELECT *, min(v) OVER g AS lowest,
           CASE WHEN max(v) OVER g > lowest THEN ceil(log2(count(*) OVER g))::INTEGER + 1 ELSE 1 END AS k,
           (max(v) OVER g - lowest) / k AS w,
           CASE WHEN w > 0 THEN stddev_samp(v) OVER g * pow(count(*) OVER g, -0.2) END AS h,
           CASE WHEN w > 0 THEN least(k - 1, floor((v - lowest) / w + 1e-9)) ELSE 0 END AS own_bin
    FROM (SELECT model_name, symbol, round(e, 8) AS v FROM {pairs})
    WINDOW g AS (PARTITION BY model_name, symbol)
)
SELECT model_name, symbol, bin_no, lowest + bin_no * w AS bin_low, bin_low + w AS bin_high,
       count(*) FILTER (own_bin = bin_no) AS n_values,
       avg(exp(-pow((lowest + (bin_no + 0.5) * w - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, unnest(range(k))::INTEGER AS bin_no FROM placed)
GROUP BY model_name, symbol, bin_no, lowest, w
