"""Individual warehouse build steps, each run in isolation on a full dataset.

Use these to inspect intermediate results when debugging an unexpected metric.
"""
