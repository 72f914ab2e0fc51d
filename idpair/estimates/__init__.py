"""Approximate analytics using sketches, sampling and weighting."""
