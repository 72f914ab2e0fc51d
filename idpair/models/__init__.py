"""Predictive models of device owners, trained on the source tables."""
