"""Spark analytics for comparing the arms of a recommendation experiment in a learning app."""

__version__ = "0.1.0"
