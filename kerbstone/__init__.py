"""Kerbstone: road-accident reports from raw files to severity predictions, on Spark."""

__version__ = "0.1.0"
