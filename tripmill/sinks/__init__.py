"""Data sinks: the raw lake, the warehouse, partitioned tables and scratch space."""
