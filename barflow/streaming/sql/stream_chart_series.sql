SELECT * EXCLUDE (band_lower) REPLACE (volume::BIGINT AS volume) FROM {chart_lines}
