"""Training, tuning, persistence and explainability for end temperature models."""
