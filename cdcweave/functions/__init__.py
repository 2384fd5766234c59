"""Column functions: token handling, strict parsing and typed casts."""
