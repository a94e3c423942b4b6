"""Column expressions shared by the operators: numbers, times, geometry, text."""
