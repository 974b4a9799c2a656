"""Data quality tests, monitors and reconciliations for the warehouse."""
