"""Data quality checks on the stored tables."""
