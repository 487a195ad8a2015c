"""Table maintenance: merges, partitions, constraints, storage layouts and catalog management."""
