"""Structured Streaming jobs.

Each ``start_*`` function starts a query that stores its checkpoint and output in the warehouse, so calling it again
resumes the query. Data may arrive months late, so no job uses an event-time watermark to drop rows.
"""
