"""End-to-end refresh, from the paginated source to the gold views."""
