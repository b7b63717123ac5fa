"""Approximate aggregations using sketches, whose size doesn't grow with the number of events, editors or pages."""
