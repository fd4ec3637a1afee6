"""Data quality jobs that detect invalid rows, keys and codes."""
