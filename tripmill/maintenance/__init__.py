"""Incremental table maintenance for new deliveries, corrected files and new zone versions."""
