"""Batch ingestion: land source files in the raw lake and load them into the warehouse."""
