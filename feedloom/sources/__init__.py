"""Data sources and sinks: source tables, message topics and the warehouse."""
