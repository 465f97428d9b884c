"""Retail jobs and reports.

Reports take ``(spark, location)``, where the location is a loaded warehouse or a directory of Parquet exports.
Jobs that write take ``(spark, source, target)`` and use a scratch warehouse when no target is given.
"""
