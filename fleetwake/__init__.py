"""Ingest, validate, extract and analyse transit vehicle position messages with Spark."""

__version__ = "0.1.0"
