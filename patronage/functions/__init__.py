"""Column expressions for data cleaning, date arithmetic, text matching and CSV parsing."""
