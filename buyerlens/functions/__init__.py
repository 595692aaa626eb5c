"""Column expressions shared by the operators: text, flags and typing rules."""
