"""Detect and redact PII using only built-in Spark functions on the executors."""
