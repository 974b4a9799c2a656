"""Machine learning models trained on stored events."""
