"""DataFrame operators: the sweep, dictionaries, staged merges, ranking, size-checked joins."""
