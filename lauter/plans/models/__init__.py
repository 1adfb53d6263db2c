"""Models that impute missing values in the directory and flag records for review."""
