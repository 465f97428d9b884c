"""The star schema: dimension and fact builds from staging, and the views that reports query."""
