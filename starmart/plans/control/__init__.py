"""The control layer: watermarks, the load log, check results and catalog registration."""
