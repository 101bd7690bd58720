"""Column expressions for raw text, numbers, dates, money and CSV records."""
