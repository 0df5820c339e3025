"""Reports built on the fact and revenue tables for dashboards and analysts."""
