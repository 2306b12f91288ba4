"""Data sources and sinks: export files, input tables and the warehouse."""
