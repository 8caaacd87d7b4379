"""Domain-agnostic DataFrame operators that keep partitions balanced on large or skewed input."""
