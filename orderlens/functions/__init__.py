"""Column-expression helpers: parsing, exact money arithmetic, text formatting."""
