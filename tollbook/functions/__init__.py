"""Column expressions: UTC time arithmetic, request predicates and text normalisation."""
