"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""
