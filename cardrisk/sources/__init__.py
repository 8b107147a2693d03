"""Data sources and sinks: tables, stores and feeds."""
