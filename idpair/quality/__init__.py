"""Data quality checks that show how the sources will behave in joins."""
