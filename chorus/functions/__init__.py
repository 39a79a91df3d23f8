"""Column expressions shared by the operators: text cleaning and matching,
UTC-exact time keys, flags and report formatting.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
