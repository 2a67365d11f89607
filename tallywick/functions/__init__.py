"""Column expression helpers. Column arguments are passed as column names or SQL expressions."""
