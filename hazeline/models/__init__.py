"""Training, persistence, inference and evaluation for the PM2.5 and outlier models."""
