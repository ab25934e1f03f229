"""Column expressions: money, calendar, stock and statistics."""
