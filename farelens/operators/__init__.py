"""DataFrame operators: profiling, market aggregates, statistics and lookups."""
