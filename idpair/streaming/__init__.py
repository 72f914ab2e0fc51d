"""Structured Streaming jobs for the device pair and telco profile feeds."""
