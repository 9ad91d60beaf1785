"""Model training and scoring on bar data."""
