"""Incremental maintenance of stored tables as deliveries arrive."""
