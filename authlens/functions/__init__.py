"""Column expressions shared by the operators: time windows, outcome counts,
request validation rules, identifiers and display labels."""
