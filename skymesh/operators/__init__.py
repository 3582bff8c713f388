"""DataFrame-to-DataFrame operators: grid, geometry joins, flattening, lineage,
deduplication and data-quality checks."""
