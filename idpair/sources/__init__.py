"""Source table schemas and readers."""
