"""Graph operators: profiling, ranking, ordering and approximate statistics."""
