"""Models that infer draft layouts and predict load characteristics from the data."""
