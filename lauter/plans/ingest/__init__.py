"""Fetch pages from a paginated source and land them in bronze."""
