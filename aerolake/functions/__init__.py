"""Column expressions shared by the operators: text, geography, time, numbers."""
