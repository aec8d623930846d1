"""Column expressions for timestamps, text, money and loan status, using only Spark built-in functions."""
