"""Column expressions, column statistics and ranking helpers shared by the operators."""
