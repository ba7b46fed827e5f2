"""Column-level building blocks: calendar keys, rounding and text clean-up as native expressions."""
