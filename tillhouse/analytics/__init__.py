"""Customer, journey and product analytics not covered by the daily marts."""
