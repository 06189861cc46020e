"""Generic DataFrame operators, independent of the commerce schema."""
