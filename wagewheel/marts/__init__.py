"""Reports and data marts built on the warehouse for finance and courier operations."""
