"""Dimension tables for ids, homes, households and handsets."""
