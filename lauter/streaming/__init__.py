"""Structured Streaming jobs for the pipeline's layers.

Each job takes a streaming DataFrame and returns a writer to pass to ``running.start``. Results do
not depend on arrival order, batch boundaries or restarts. No job uses a watermark, because late
records must never be dropped.
"""
