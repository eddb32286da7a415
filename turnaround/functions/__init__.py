"""Column helpers. Each returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation."""
