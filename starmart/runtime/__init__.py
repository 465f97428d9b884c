"""Session settings, scratch storage and other runtime utilities shared by all jobs."""
