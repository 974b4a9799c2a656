"""Staging views and daily marts, built in full or refreshed incrementally by date."""
