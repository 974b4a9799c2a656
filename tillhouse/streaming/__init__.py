"""Structured Streaming jobs that consume the landing zone and the live feed."""
