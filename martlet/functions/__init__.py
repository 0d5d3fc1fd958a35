"""Column-level functions: hashed keys, signed amounts, dates."""
