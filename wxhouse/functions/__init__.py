"""Column helpers: pure expressions that stay inside Spark's code generation."""
