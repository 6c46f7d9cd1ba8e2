"""Column expressions shared by the operators: numbers, dates, symbols and labels."""
