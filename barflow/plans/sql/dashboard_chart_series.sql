SELECT * FROM {chart_lines}
