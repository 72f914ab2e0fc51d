"""Specs, builds, size forecasts and staging copies of the dashboard's wide tables."""
