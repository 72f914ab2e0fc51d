"""Dashboard reports and metrics."""
