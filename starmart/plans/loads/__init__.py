"""End-to-end load pipelines: the full load, incremental loads, and merges that avoid a rebuild."""
