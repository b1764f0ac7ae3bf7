"""DataFrame operators. Each takes and returns DataFrames and is generic over
its key columns, so they compose with ``DataFrame.transform``."""
