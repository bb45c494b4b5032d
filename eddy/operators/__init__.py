"""DataFrame operators: keyed rolling aggregates, keying and routing."""
