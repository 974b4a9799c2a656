"""Data profiling for stored events, feed deliveries and landed files."""
