"""Column expressions: exact rates, recodes, bins and bands."""
