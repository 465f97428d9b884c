"""Starmart builds, validates and queries a retail star schema with PySpark."""

__version__ = "0.1.0"
