"""Sales, inventory and demand analytics for a retail chain, on Apache Spark."""

__version__ = "0.1.0"
