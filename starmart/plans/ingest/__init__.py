"""Ingest source rows into the staging layer and record all rejected rows."""
