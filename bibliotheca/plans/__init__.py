"""Jobs: read inputs, run operators, write results atomically."""
