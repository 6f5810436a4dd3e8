"""Table builders: chains of operators that produce the report tables."""
