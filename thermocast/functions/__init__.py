"""Column expressions shared by the operators.

Arguments typed ``str`` are column names or SQL expressions.
"""
