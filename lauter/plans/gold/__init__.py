"""Gold-layer aggregates and reports built from cleaned listings."""
