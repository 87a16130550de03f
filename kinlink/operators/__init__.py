"""Table-to-table operators: blocking, pair comparison, labels, metrics and learning."""
