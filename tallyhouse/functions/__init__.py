"""Column functions. Each builds an expression that works in batch and streaming queries."""
