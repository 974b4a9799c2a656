"""Event ingestion pipeline: land, validate, quarantine, load, audit and replay."""
