"""Read-only dashboard queries: trailing windows, headline metrics and recent runs."""
