"""Column expressions shared by batch and streaming jobs. Every function here
returns a ``Column`` built from Spark's own functions, so it stays inside the
JVM and whole-stage code generation."""
