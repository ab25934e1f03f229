"""Data sources and sinks for input tables and results."""
