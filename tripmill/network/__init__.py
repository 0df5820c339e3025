"""Graph algorithms with zones as vertices and trips as edges.

Each job aggregates trips to one row per route, then iterates over those rows using joins. Each
iteration is materialized to shared storage, which truncates the query plan and survives executor
loss.
"""
