"""Column expressions shared by the operators. Everything here is built from
Spark's own functions so it stays inside whole-stage code generation."""
