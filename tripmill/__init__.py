"""Tripmill: a Spark warehouse for taxi and for-hire trip records."""

__version__ = "0.1.0"
