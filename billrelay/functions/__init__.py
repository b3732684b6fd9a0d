"""Column expressions for text, timestamps, money and IDs, using only built-in Spark functions (no UDFs)."""
