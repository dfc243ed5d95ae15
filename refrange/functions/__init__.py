"""Column expressions. All are made of built-in functions, so they stay inside generated code."""
