"""Models trained on vessel tracks. Predictions are deterministic for a given input."""
