"""Column expressions: standardisation of identifiers and pairwise distances."""
