"""Column expressions and parameter rules shared by the operators."""
