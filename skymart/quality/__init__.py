"""Data quality checks and repairs for deliveries and the stored warehouse."""
