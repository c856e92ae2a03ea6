"""Column expressions for money, dates, text and seeded random draws, using only Spark built-ins."""
