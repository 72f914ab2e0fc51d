"""Spark jobs that turn linked advertising ids into data about people who changed handset."""

__version__ = "0.1.0"
