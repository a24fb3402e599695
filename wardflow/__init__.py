"""A clinic network's data warehouse on PySpark: raw files to validated tables, marts and extracts."""

__version__ = "0.1.0"
