"""Training, tuning and persistence of the launch success models."""
