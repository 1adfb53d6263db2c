"""Build the silver table of cleaned listings and keep it up to date."""
