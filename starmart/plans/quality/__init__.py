"""Profiling and data quality. These jobs report on the data and never change it."""
