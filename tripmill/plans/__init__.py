"""Warehouse models: staged trips, the zone dimension, the fact tables and revenue."""
