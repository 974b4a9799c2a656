"""Readers and writers for the landing zone, feed, catalog file and warehouse."""
