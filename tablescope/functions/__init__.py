"""Column expressions and small shared building blocks used by the operators."""
