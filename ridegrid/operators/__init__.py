"""DataFrame operators: each takes and returns DataFrames, doing no I/O."""
