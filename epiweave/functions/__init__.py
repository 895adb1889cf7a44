"""Column expressions for geographic codes, dates, measures, windows and CSV parsing."""
