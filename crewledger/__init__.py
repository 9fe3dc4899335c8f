"""Workforce analytics on Spark: typed loads, effective-dated histories, exact statistics and reports."""

__version__ = "0.1.0"
