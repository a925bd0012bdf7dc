"""Column expressions: parsing, time-series windows, indicators and signals."""
