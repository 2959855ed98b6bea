"""Training, saving, loading and evaluating the four models."""
