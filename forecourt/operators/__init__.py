"""Generic DataFrame operators, parameterised by column name and free of domain-specific logic."""
