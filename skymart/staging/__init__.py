"""Validate yearly deliveries and stage them for the warehouse load."""
