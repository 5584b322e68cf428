"""Column expressions shared by the operators: ids, times, action codes, text."""
