"""Column expressions, plus Arrow helpers for numerical operations that Spark SQL lacks."""
