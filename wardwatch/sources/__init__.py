"""Data sources and sinks: input tables, broker messages and output tables."""
