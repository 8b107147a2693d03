"""Graph analytics over cards, users and merchants.

The algorithms operate on ``arcs``: DataFrames with ``src`` and ``dst`` columns that contain every
edge in both directions. Each iteration is a join and an aggregation, materialized to shared storage
before the next. A node's adjacency list is never collected in one place.
"""
