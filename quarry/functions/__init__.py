"""Column-expression helpers built only from Spark built-in functions, so
they stay inside whole-stage code generation."""
