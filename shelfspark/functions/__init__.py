"""Column expressions shared by the operators: rounding, text, time and JSON helpers."""
