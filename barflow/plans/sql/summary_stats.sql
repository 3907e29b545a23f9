SELECT symbol,
       avg(open) AS open_mean, stddev_samp(open) AS open_stddev, min(open) AS open_min, max(open) AS open_max,
       avg(high) AS high_mean, stddev_samp(high) AS high_stddev, min(high) AS high_min, max(high) AS high_max,
       avg(low) AS low_mean, stddev_samp(low) AS low_stddev, min(low) AS low_min, max(low) AS low_max,
       avg(close) AS close_mean, stddev_samp(close) AS close_stddev,
       min(close) AS close_min, max(close) AS close_max,
       avg(adj_close) AS adj_close_mean, stddev_samp(adj_close) AS adj_close_stddev,
       min(adj_close) AS adj_close_min, max(adj_close) AS adj_close_max,
       avg(volume) AS volume_mean, stddev_samp(volume) AS volume_stddev,
       min(volume)::DOUBLE AS volume_min, max(volume)::DOUBLE AS volume_max
FROM {daily_rows}
GROUP BY symbol
