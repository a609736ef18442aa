"""Column expressions: parsing, time, geodesy, H3 cells and well-known binary."""
