"""Domain-agnostic operators that take DataFrames and column names."""
