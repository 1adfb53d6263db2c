"""Validate, impute and analyse listing coordinates."""
