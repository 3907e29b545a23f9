"""Column expressions: parsing, exchange time, indicators, error metrics and signal labels."""
