"""General-purpose DataFrame operators, all designed to tolerate key skew."""
