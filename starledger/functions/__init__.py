"""Column expressions for dates and money, using only built-in Spark functions."""
