"""Advertising analytics on PySpark: ingest, validate, clean, aggregate and model ad events."""

__version__ = "0.1.0"
