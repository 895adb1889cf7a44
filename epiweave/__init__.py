"""Combine public-health surveillance feeds into dashboard-ready panels with PySpark."""

__version__ = "0.2.0"
