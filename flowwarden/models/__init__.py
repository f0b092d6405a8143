"""Training, persistence and scoring for the scaler, neural classifier and isolation forest."""
