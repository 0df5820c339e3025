"""Sketch-based and sample-based estimates, and projections of late-arriving trips."""
