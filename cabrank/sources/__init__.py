"""Data sources and storage: inputs, stored tables and saved models."""
