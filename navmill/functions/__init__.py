"""Column expressions and row-level helpers shared by the operators."""
