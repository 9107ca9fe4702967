"""A flight warehouse on Spark: clean yearly feeds, stage them, load a star schema, report."""

__version__ = "0.1.0"
