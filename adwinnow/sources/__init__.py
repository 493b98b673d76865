"""Data sources and sinks: schemas, input tables and stored output tables."""
