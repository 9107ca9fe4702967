"""Conform the yearly feeds, each with its own schema, to the canonical flight schema."""
