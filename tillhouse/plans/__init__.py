"""End-to-end jobs: the daily run, the rebuild and the live feed's streaming pipeline."""
