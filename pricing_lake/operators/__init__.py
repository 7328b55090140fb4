"""Domain-agnostic DataFrame operators: merges, lookups, ranking and profiling."""
